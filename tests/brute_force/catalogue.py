"""Reference implementations of the jobs that combine the outputs of other jobs."""

import json
import re
from collections import Counter

from tests.brute_force import bottles, grapes, pages, ratings
from tests.brute_force.basics import (
    fold,
    group_by,
    only,
    has_overlong_value,
    present,
    price,
    score,
    trim,
    unquoted,
    values,
)


def override_tables(source, **tables):
    """Return a new table set backed by the same directory as ``source``, with the given tables overridden."""
    overridden = type(source)(source.folder)
    vars(overridden).update(tables)
    return overridden


def publish_wine_catalogue(tables):
    golden_records = {
        row["wine_id"]: row for row in bottles.golden_wine_records(tables)
    }
    ratings_by_id = {row["id"]: row for row in ratings.link_offers_to_ratings(tables)}
    shares_by_id = group_by(grapes.bottle_grape_shares(tables), "id")
    for wine, rows in bottles.wines(tables):
        blend_id = max(
            (row["id"] for row in rows if shares_by_id[row["id"]]), default=None
        )
        priced_rows = [row for row in rows if price(row["price"])]
        prices_per_litre = [
            price(row["price"]) / (bottles.measures(row)["litres"] or 0.75)
            for row in priced_rows
        ]
        yield {
            **wine,
            **only(
                golden_records[wine["wine_id"]],
                ["country", "appellation", "color", "offers"],
            ),
            **only(ratings_by_id[wine["wine_id"]], ["vintage_id", "rating"]),
            "blend_id": blend_id,
            "grapes": sorted(values(shares_by_id[blend_id], "grape")),
            "lowest_per_litre": min(prices_per_litre, default=None),
        }


def clean_early_bottles(tables):
    appended_rows = (
        row for row in bottles.bulk_append_early_bottles(tables) if row["appended"]
    )
    mapped_rows = [
        row | {"id": index, "region": row["country"]}
        for index, row in enumerate(appended_rows)
    ]
    auction_by_id = {
        row["raw_id"]: row
        for row in bottles.clean_auction_bottles(
            override_tables(tables, crawled_bottles=mapped_rows)
        )
    }
    for row in mapped_rows:
        cleaned_row = auction_by_id.get(
            row["id"],
            row
            | {
                "region": None,
                "vintage": bottles.extract_name_and_vintage(row)["vintage"],
            },
        )
        resolved_grapes = (
            grapes.resolve_grape(tables, part)[0]
            for part in re.split("[/|]", row["grape"] or "")
        )
        yield {
            **only(cleaned_row, ["name", "vintage", "country", "region"]),
            **only(row, ["winery", "url", "website"]),
            **only(bottles.measures(row), ["price_eur", "alcohol_percent"]),
            "grapes": list(filter(None, resolved_grapes)),
        }


def resolve_winery_spellings(tables):
    reference_names = {
        fold(ratings.get(match, "vintage.wine.winery.name") or "")
        for match in ratings.matches(tables)
    } - {""}
    for spelling, count in Counter(
        filter(None, (present(row["winery"]) for row in tables.crawled_bottles))
    ).items():
        scores = {name: score(fold(spelling), name) for name in reference_names}
        best_score = max(scores.values(), default=0)
        best_matches = [
            name for name in reference_names if scores[name] == best_score > 0
        ]
        resolution = {
            "winery": min(best_matches, default=None),
            "score": best_score,
            "tied": len(best_matches),
        }
        yield {
            "spelling": spelling,
            "folded": fold(spelling),
            "uses": count,
        } | resolution


def collect_shop_by_profile(tables):
    reachable_urls = {
        row["url"]
        for row in pages.reachable_listing_pages(tables)
        if row["website"] == "curio"
    }
    links = []
    for listing in pages.usable(tables.listing_pages, "curio"):
        page = pages.parse_html(listing["html"])
        last_items = [
            item
            for pager in page.find("ul.pagination")
            for item in pager.children()[-1:]
            if item.tag == "li"
        ]
        href = pages.at(
            pages.attributes(
                [a for item in last_items for a in item.children() if a.tag == "a"],
                "href",
            )
        )
        listing_last_page = (
            page_match := re.search(r"=([0-9]+)\Z", href or "")
        ) and int(page_match[1])
        if listing["url"] in reachable_urls:
            links += [
                {"url": url, "last": listing_last_page}
                for url in pages.attributes(page.find("span.image_zoom", "a"), "href")
            ]
    for capture in pages.usable(tables.product_pages, "curio"):
        if inbound_links := [link for link in links if link["url"] == capture["url"]]:
            page = pages.parse_html(capture["html"])
            nodes_by_field = {"name": page.find("h1"), "price": page.find("body", "p")}
            row = {
                name: trim(pages.at(pages.texts(nodes)))
                for name, nodes in nodes_by_field.items()
            }
            row |= only(capture, ["capture_id", "url", "website"])
            if not has_overlong_value(row):
                last_page = max(values(inbound_links, "last"), default=None)
                yield {name: unquoted(value) for name, value in row.items()} | {
                    "last_page": last_page
                }


def cleaned_rows_by_raw_id(source):
    return {
        row["raw_id"]: row
        for row in bottles.all_cleaned(source)
        if not has_overlong_value(row)
    }


def diff_cleaned_rows(before, after):
    old = cleaned_rows_by_raw_id(before)
    new = cleaned_rows_by_raw_id(after)
    for raw_id, row in (old | new).items():
        old_grape, new_grape = (
            snapshot.get(raw_id, {}).get("grape") for snapshot in (old, new)
        )
        matched_action = "kept" if old_grape == new_grape else "updated"
        action = (
            "added"
            if raw_id not in old
            else matched_action if raw_id in new else "removed"
        )
        yield only(row, ["raw_id", "website"]) | {
            "action": action,
            "old_grape": old_grape,
            "new_grape": new_grape,
        }


def response_file_rows(file_name, body):
    try:
        matches = ratings.get_match_list(
            json.loads(
                body, parse_int=ratings.RawJsonNumber, parse_float=ratings.RawJsonNumber
            )
        )
        outcome = "no_list" if matches is None else "match" if matches else "empty"
    except ValueError:
        matches, outcome = None, "malformed"
    for position, match in enumerate(matches, 1) if matches else [(0, None)]:
        yield {
            "file_name": file_name,
            "position": position,
            "outcome": outcome,
        } | ratings.to_export_row(match)
