"""Reference implementations of the jobs that process rating API responses and reviews."""

import json
import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from functools import cache
from itertools import count, groupby

from tests.brute_force.basics import (
    fold,
    group_by,
    mean,
    newest,
    only,
    has_overlong_value,
    present,
    trim,
    unquoted,
    values,
)
from tests.brute_force.bottles import wine_key, wines
from tests.brute_force.grapes import candidates_of, resolve_grape, extract_spellings


class RawJsonNumber(str):
    """A JSON number stored as its original text."""


def documents(rows):
    for row in rows:
        try:
            document = json.loads(
                row["body"], parse_int=RawJsonNumber, parse_float=RawJsonNumber
            )
        except (TypeError, ValueError):
            continue
        if row["http_status"] == 200 and isinstance(document, dict):
            yield row, document


def get(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def number(value, path, kind=float):
    field_value = get(value, path)
    return kind(field_value) if isinstance(field_value, RawJsonNumber) else None


def names(value, path, name="name"):
    items = get(value, path)
    return [get(item, name) for item in items] if isinstance(items, list) else None


def join_names(value, path):
    non_null_names = [name for name in names(value, path) or [] if name is not None]
    return "|".join(non_null_names) if non_null_names else None


def get_text_or_none(value, path):
    text = get(value, path)
    return (
        None
        if text == "" or isinstance(text, RawJsonNumber) and float(text) == 0
        else text
    )


def get_or_empty_token(value, path):
    return "empty" if get(value, path) is None else get(value, path)


def get_match_list(document):
    match_list = get(document, "explore_vintage.matches")
    return match_list if isinstance(match_list, list) else None


@cache
def matches(source):
    return [
        only(row, ["response_id", "page_no", "url", "fetched_at"])
        | {"position": position, "vintage_id": number(match, "vintage.id", int)}
        | {"vintage": get(match, "vintage"), "price": get(match, "price")}
        for row, document in documents(source.explore_responses)
        for position, match in enumerate(get_match_list(document) or [], 1)
    ]


def matches_with_vintage_id(source):
    return [match for match in matches(source) if match["vintage_id"] is not None]


def get_latest_matches(source):
    return newest(
        matches_with_vintage_id(source),
        ["vintage_id"],
        ["fetched_at", "response_id", "position"],
    )


@cache
def details(source):
    """Return detail documents grouped by vintage ID, oldest first."""
    rows = [
        row | document | {"id": number(document, "vintage.id", int)}
        for row, document in documents(source.vintage_details)
    ]
    rows.sort(key=lambda row: (row["fetched_at"], row["fetch_id"]))
    return group_by([row for row in rows if row["id"] is not None], "id")


def get_latest_detail(source, match):
    return [None, *details(source).get(match["vintage_id"], [])][-1]


def to_export_row(match):
    text_column_paths = {
        "website_id": "vintage.id",
        "winery": "vintage.wine.winery.name",
        "name": "vintage.wine.name",
        "vintage": "vintage.year",
        "region": "vintage.wine.region.name",
        "country": "vintage.wine.region.country.name",
        "image_label": "vintage.image.location",
        "url": "price.url",
    }
    return {
        name: get_text_or_none(match, path) for name, path in text_column_paths.items()
    } | {
        "rating": number(match, "vintage.statistics.ratings_average") or None,
        "price": number(match, "price.amount") or None,
        "discounted_from": number(match, "price.discounted_from") or None,
        "image": get(match, "vintage.image.variations.bottle_medium"),
        "grapes": names(match, "vintage.wine.style.grapes"),
        "top_list_rankings": names(match, "vintage.top_list_rankings", "top_list.name"),
    }


def export_vintages_csv(tables):
    for rows in group_by(matches_with_vintage_id(tables), "vintage_id").values():
        yield to_export_row(
            min(
                rows,
                key=lambda match: (
                    match["page_no"],
                    match["response_id"],
                    match["position"],
                ),
            )
        )


def stream_new_vintages(tables):
    for rows in group_by(matches_with_vintage_id(tables), "vintage_id").values():
        first_match = min(
            rows, key=lambda match: (match["response_id"], match["position"])
        )
        yield only(first_match, ["vintage_id", "response_id", "position"]) | only(
            to_export_row(first_match), ["name", "winery", "rating", "price"]
        )


def load_red_wines(tables):
    latest_images = newest(
        [row for row in tables.label_images if row["image_bytes"] is not None],
        ["url"],
        ["fetched_at", "fetch_id"],
    )
    images_by_url = {row["url"]: row["image_bytes"] for row in latest_images}
    for match in matches(tables):
        vintage = match["vintage"]
        detail = get_latest_detail(tables, match)
        raw_url = get(vintage, "image.variations.bottle_medium") or get(
            vintage, "image.location"
        )
        img_url = None if raw_url is None else "http://" + raw_url.lstrip("/")
        yield only(match, ["response_id", "position"]) | {
            "title": get_or_empty_token(vintage, "name"),
            "grade": get_or_empty_token(vintage, "statistics.ratings_average"),
            "score": get_or_empty_token(vintage, "statistics.ratings_count"),
            "country": get_or_empty_token(vintage, "wine.region.country.name"),
            "img_url": img_url,
            "img_content": images_by_url.get(img_url),
            "winery": get_or_empty_token(vintage, "wine.winery.name"),
            "region": get_or_empty_token(vintage, "wine.region.name"),
            "regional_styles": get_or_empty_token(vintage, "wine.style.name"),
            "food": join_names(vintage, "wine.style.food"),
            "grapes": join_names(detail, "vintage.wine.grapes"),
            "acidity": get_or_empty_token(detail, "vintage.wine.style.acidity"),
            "alcohol": get_or_empty_token(detail, "vintage.wine.alcohol"),
        }


def load_early_bottles(tables):
    column_map = {
        "name": "title",
        "pays": "country",
        "domaine": "winery",
        "cepage": "grapes",
        "degre_alcool": "alcohol",
        "viticulture": "regional_styles",
    }
    for match, wine in zip(matches(tables), load_red_wines(tables)):
        row = only(match, ["response_id", "position", "url"]) | {
            name: wine[src] for name, src in column_map.items()
        }
        if not has_overlong_value(row):
            yield {name: unquoted(value) for name, value in row.items()} | {
                "website": "ratings"
            }


def get_rated_vintages(source):
    return [
        {
            "vintage_id": match["vintage_id"],
            "name": get(match, "vintage.name"),
            "rating": number(match, "vintage.statistics.ratings_average"),
            "price": number(match, "price.amount"),
            "country": get(match, "vintage.wine.region.country.name"),
            "region": get(match, "vintage.wine.region.name"),
            "match": match,
        }
        for match in get_latest_matches(source)
    ]


def catalogue_search_pages(tables):
    results = []
    for row in get_rated_vintages(tables):
        if (
            number(row, "match.vintage.wine.type_id") == 1
            and (row["rating"] or 0) >= 3.5
            and 7 <= (row["price"] or 0) <= 30
        ):
            price, list_price = (
                number(row, f"match.price.{key}", Fraction) or 0
                for key in ("amount", "discounted_from")
            )
            discount_bps = (
                math.floor(10000 * (list_price - price) / list_price + Fraction(1, 2))
                if list_price > price
                else 0
            )
            results.append(
                only(row, ["vintage_id", "name", "rating", "price"])
                | {"discount_percent": Decimal(discount_bps).scaleb(-2)}
            )
    results.sort(key=lambda row: (-row["discount_percent"], row["vintage_id"]))
    return [
        row | {"result_no": index + 1, "page_no": index // 25 + 1}
        for index, row in enumerate(results)
    ]


def best_value_by_region(tables):
    eligible_rows = [
        row
        for row in get_rated_vintages(tables)
        if (row["rating"] or 0) > 0 and (row["price"] or 0) > 0
    ]
    for region_key, rows in group_by(eligible_rows, "country", "region").items():
        for row in rows if None not in region_key else ():
            equal_or_better = {
                (r["rating"], r["price"])
                for r in rows
                if r["rating"] >= row["rating"] and r["price"] <= row["price"]
            }
            if len(equal_or_better) == 1:
                yield only(row, set(row) - {"match"}) | {"rivals": len(rows)}


def food_grape_pairings(tables):
    baskets = [
        (
            set(names(match, "vintage.wine.style.food") or []) - {None},
            set(names(get_latest_detail(tables, match), "vintage.wine.grapes") or [])
            - {None},
        )
        for match in get_latest_matches(tables)
    ]
    baskets = [(foods, grapes) for foods, grapes in baskets if foods and grapes]
    food_counts, grape_counts = (
        Counter(name for basket in baskets for name in basket[index])
        for index in (0, 1)
    )
    for (food, grape), pair_count in Counter(
        (f, g) for foods, grapes in baskets for f in foods for g in grapes
    ).items():
        lift = pair_count * len(baskets) / (food_counts[food] * grape_counts[grape])
        yield {"food": food, "grape": grape, "vintages": pair_count, "lift": lift}


def link_offers_to_ratings(tables):
    ratings = []
    for match in get_latest_matches(tables):
        winery, name, vintage = (
            present(get(match, f"vintage.{path}"))
            for path in ("wine.winery.name", "wine.name", "year")
        )
        ratings.append(
            {
                "key": wine_key(winery, name, None, vintage),
                "vintage_id": match["vintage_id"],
                "rating": number(match, "vintage.statistics.ratings_average") or None,
                "ratings_count": number(match, "vintage.statistics.ratings_count", int),
            }
        )
    ratings.sort(
        key=lambda row: (
            row["ratings_count"] is None,
            -(row["ratings_count"] or 0),
            row["vintage_id"],
        )
    )
    ratings_by_key = group_by(ratings, "key")
    for offer in (offer for _, offers in wines(tables) for offer in offers):
        candidates = ratings_by_key[offer["key"]]
        yield {"id": offer["id"], "candidates": len(candidates)} | only(
            [*candidates, {}][0], ["vintage_id", "rating", "ratings_count"]
        )


def stream_match_details(tables):
    for match in matches_with_vintage_id(tables):
        match_ts, rows = match["fetched_at"], details(tables).get(
            match["vintage_id"], []
        )
        detail = next(
            (
                row
                for row in rows
                if match_ts <= row["fetched_at"] <= match_ts + timedelta(minutes=10)
            ),
            None,
        )
        yield only(match, ["response_id", "position", "vintage_id"]) | {
            "detail_id": get(detail, "fetch_id"),
            "alcohol": number(detail, "vintage.wine.alcohol"),
            "grapes": join_names(detail, "vintage.wine.grapes"),
        }


def stream_vintage_prices(tables):
    priced_matches = [
        match
        for match in matches_with_vintage_id(tables)
        if (number(match, "price.amount") or 0) > 0
    ]
    priced_matches.sort(
        key=lambda match: (match["fetched_at"], match["response_id"], match["position"])
    )
    for vintage_id, rows in group_by(priced_matches, "vintage_id").items():
        prices = [number(match, "price.amount") for match in rows]
        yield {
            "vintage_id": vintage_id,
            "price": prices[-1],
            "seen_at": rows[-1]["fetched_at"],
            "previous_price": [None, *prices][-2],
            "lowest_price": min(prices),
            "sightings": len(prices),
        }


def search_page_gaps(tables):
    for search_key, rows in group_by(tables.explore_responses, "search_key").items():
        responses = [
            (row["page_no"], get_match_list(document))
            for row, document in documents(rows)
        ]
        fetched_pages, last_page = {
            page for page, items in responses if items is not None
        }, max(values(rows, "page_no"))
        expected_pages = range(
            1,
            min(
                last_page
                + (last_page in fetched_pages and (last_page, []) not in responses),
                30000,
            )
            + 1,
        )
        for gap in (
            list(pages)
            for is_fetched, pages in groupby(expected_pages, fetched_pages.__contains__)
            if not is_fetched
        ):
            attempts = sum(gap[0] <= row["page_no"] <= gap[-1] for row in rows)
            yield {
                "search_key": search_key,
                "from_page": gap[0],
                "to_page": gap[-1],
                "attempts": attempts,
            }


def api_path_census(tables):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        RawJsonNumber: "number",
        bool: "boolean",
        type(None): "null",
    }

    def walk_json(path, value):
        yield {"path": path, "json_type": json_types[type(value)]}
        for key, member in value.items() if isinstance(value, dict) else ():
            yield from walk_json(f"{path}.{key}", member)
        for element in value if isinstance(value, list) else ():
            yield from walk_json(f"{path}[]", element)

    for source in ("explore_responses", "vintage_details"):
        occurrences = [
            node | {"document": index, "at": row["fetched_at"]}
            for index, (row, document) in enumerate(documents(getattr(tables, source)))
            for key, member in document.items()
            for node in walk_json(key, member)
        ]
        for (path, json_type), rows in group_by(
            occurrences, "path", "json_type"
        ).items():
            counts = {
                "occurrences": len(rows),
                "documents": len(set(values(rows, "document"))),
            }
            yield {
                "source": source,
                "path": path,
                "json_type": json_type,
                "first_seen_at": min(values(rows, "at")),
            } | counts


def duplicate_label_images(tables):
    latest_images = newest(
        [row for row in tables.label_images if row["image_bytes"]],
        ["url"],
        ["fetched_at", "fetch_id"],
    )
    for image_bytes, rows in group_by(latest_images, "image_bytes").items():
        group_summary = {
            "keep_url": min(values(rows, "url")),
            "copies": len(rows),
            "size_bytes": len(image_bytes),
        }
        yield from (
            {"url": row["url"]} | group_summary for row in rows if len(rows) > 1
        )


def collect_vintage_ratings(tables):
    keys = ["vintage_ref", "vintage_year", "page_no"]
    latest_pages = newest(
        [row for row in tables.rating_pages if row["reviews"] is not None],
        keys,
        ["fetched_at", "fetch_id"],
    )
    for rows in group_by(latest_pages, *keys[:2]).values():
        pages = {row["page_no"]: row for row in rows if row["reviews"]}
        for page_no in range(
            1, next(page_no for page_no in count(1) if page_no not in pages)
        ):
            for position, review in enumerate(pages[page_no]["reviews"], 1):
                yield only(pages[page_no], keys) | {"position": position} | only(
                    review or {}, ["rating", "note", "created_at"]
                )


def vintage_rating_summary(tables):
    published_ratings = {
        str(row["vintage_id"]): row["rating"] or None
        for row in get_rated_vintages(tables)
    }
    for vintage_ref, rows in group_by(
        collect_vintage_ratings(tables), "vintage_ref"
    ).items():
        reviews = [
            duplicates[0]
            for duplicates in group_by(rows, "rating", "note", "created_at").values()
        ]
        ratings = values(reviews, "rating")
        yield {
            "vintage_ref": vintage_ref,
            "reviews": len(reviews),
            "with_note": sum(bool(trim(review["note"])) for review in reviews),
            "mean_rating": mean(ratings),
            "median_rating": statistics.median(ratings) if ratings else None,
            "last_review_at": max(values(reviews, "created_at"), default=None),
            "published_rating": published_ratings.get(vintage_ref),
        }


def export_app_reviews(tables):
    for row in tables.app_reviews:
        flattened = {
            "developer_response": get(row, "developer_response.body"),
            "review_date": f"{row['posted_at']:%d/%m/%Y}",
        }
        yield only(row, ["app_id", "app_name", "title", "review", "rating"]) | flattened


def reviews_by_app(source):
    return group_by(
        {repr(row): row for row in source.app_reviews}.values(), "app_id"
    ).items()


def app_rating_trend(tables):
    for app_id, rows in reviews_by_app(tables):
        rows_by_month = group_by(
            [
                row | {"month": 12 * row["posted_at"].year + row["posted_at"].month}
                for row in rows
            ],
            "month",
        )
        for month, reviews in rows_by_month.items():
            yield {
                "app_id": app_id,
                "month_start": reviews[0]["posted_at"].date().replace(day=1),
                "reviews": len(reviews),
                "mean_rating": mean(values(reviews, "rating")),
                "complaints": sum(review["rating"] <= 2 for review in reviews),
                "answered": sum(
                    get(review, "developer_response.body") is not None
                    for review in reviews
                ),
                "trailing_mean": mean(
                    [
                        row["rating"]
                        for lag in range(3)
                        for row in rows_by_month.get(month - lag, [])
                    ]
                ),
            }


def app_complaint_terms(tables):
    def extract_terms(row):
        text = f"{row['title'] or ''} {row['review'] or ''}".lower()
        return {
            word
            for is_alpha, chars in groupby(text, str.isalpha)
            if is_alpha and len(word := "".join(chars)) >= 4
        }

    for app_id, rows in reviews_by_app(tables):
        negative_counts = Counter(
            term for row in rows if row["rating"] <= 2 for term in extract_terms(row)
        )
        positive_counts = Counter(
            term for row in rows if row["rating"] >= 4 for term in extract_terms(row)
        )
        ranked = sorted(
            (-(n + 1) / (positive_counts[term] + 1), -n, term)
            for term, n in negative_counts.items()
            if n >= 2
        )
        for rank, (negated_contrast, _, term) in enumerate(ranked[:20], 1):
            metrics = {
                "bad_reviews": negative_counts[term],
                "good_reviews": positive_counts[term],
                "contrast": -negated_contrast,
            }
            yield {"app_id": app_id, "place": rank, "term": term} | metrics


def propose_grape_synonyms(tables):
    bottles_by_id = group_by(tables.crawled_bottles, "id")
    vintages_by_term = defaultdict(set)
    cooccurrences = defaultdict(set)
    for offer in link_offers_to_ratings(tables):
        api_grapes = {
            fold(name or "")
            for name in names(get_latest_detail(tables, offer), "vintage.wine.grapes")
            or []
        } - {""}
        terms = set(map(fold, extract_spellings(bottles_by_id[offer["id"]][0]))) - {""}
        for term in terms - api_grapes if api_grapes else ():
            vintages_by_term[term].add(offer["vintage_id"])
            cooccurrences[term] |= {
                (grape, offer["vintage_id"]) for grape in api_grapes - terms
            }
    for term in filter(cooccurrences.get, cooccurrences):
        grape_counts = Counter(grape for grape, _ in cooccurrences[term])
        proposed_grape = max(sorted(grape_counts), key=grape_counts.get)
        yield {
            "term": term,
            "proposed": proposed_grape,
            "vintages": grape_counts[proposed_grape],
            "term_vintages": len(vintages_by_term[term]),
            "known": (proposed_grape, term)
            in group_by(candidates_of(tables), "grape", "candidate"),
            "current_grape": resolve_grape(tables, term)[0],
        }
