"""Reference implementations of the jobs that read the raw bottle table."""

import re
import statistics
from collections import Counter
from functools import cache
from itertools import groupby

from tests.brute_force.basics import (
    FIELDS,
    NULL_TOKENS,
    InMemoryTables,
    most_common_value,
    compact,
    families,
    fold,
    group_by,
    lower,
    mean,
    newest,
    only,
    has_overlong_value,
    plain,
    present,
    price,
    score,
    title,
    trim,
    unquoted,
    values,
    year,
)
from tests.brute_force.grapes import (
    blend_parse_boutique,
    blend_resolve_auction,
    find_similar_pairs,
    format_blend,
)
from tests.brute_force.pages import (
    SHOP_EXTRACTORS,
    collect_all_shops,
    linked_capture_ids,
    usable,
)


def cleaned(source, shop, blanks, changes):
    def nullify_blanks(row):
        return {field: None if row[field] in blanks else row[field] for field in FIELDS}

    result = []
    for raw in source.crawled_bottles:
        if raw["website"] == shop:
            row = nullify_blanks(
                nullify_blanks(raw) | changes(nullify_blanks(raw), raw["id"])
            )
            result.append(
                {"raw_id": raw["id"]}
                | {field: unquoted(value) for field, value in row.items()}
            )
    return result


def extract_name_and_vintage(row):
    name = row["name"]
    for marker in filter(None, (row["ranking"], row["vintage"])):
        name = name and name.partition(marker)[0]
    return {
        "name": name,
        "vintage": (
            row["vintage"] if re.fullmatch("[0-9]+", row["vintage"] or "") else None
        ),
    }


def clean_merchant_bottles(tables):
    return cleaned(
        tables,
        "merchant",
        [""],
        lambda row, _: {"price": row["price"] and row["price"].replace(",", ".")},
    )


def clean_boutique_bottles(tables):
    blends = group_by(blend_parse_boutique(tables), "id")

    def clean_fields(row, bottle_id):
        size = (row["bottle_size"] or "").replace("cl", "").strip()
        parts = blends[bottle_id]
        return extract_name_and_vintage(row) | {
            "bottle_size": (
                str(int(size) / 100)
                if re.fullmatch("[0-9]+", size) and int(size)
                else None
            ),
            "alcool": row["alcool"]
            and re.sub(r"[^0-9]\Z", "", row["alcool"].replace(",", ".")),
            "viticulture": (
                None
                if row["viticulture"] in (None, "-")
                else title(row["viticulture"]).strip()
            ),
            "grape": (
                None
                if any(values(parts, "parse_error"))
                else format_blend(parts, values(parts, "grape_name"))
            ),
        }

    return cleaned(tables, "boutique", ["", "NULL"], clean_fields)


def clean_auction_bottles(tables):
    blends = {row["id"]: row["blend"] for row in blend_resolve_auction(tables)}

    def clean_fields(row, bottle_id):
        size = (row["bottle_size"] or "").replace("L", "")
        name = extract_name_and_vintage(row)["name"] or ""
        if re.fullmatch(r"[0-9]*\.?[0-9]+", size.strip()):
            name = name.replace(f"({int(float(size) * 100)}cl)", "")
        region = trim(row["region"]) or ""
        country = region and "France"
        if " - " in region and not re.search(
            "sud|ouest|rhône|rhone|alpes", region.lower()
        ):
            country, region = (title(part.strip()) for part in region.split(" - ")[:2])
            region = None if region == country else region
        return extract_name_and_vintage(row) | {
            "name": re.split(r"\((?:cbo|Cbo|CBO)", name)[0],
            "bottle_size": size,
            "country": country,
            "region": None if region == "Autres régions" else region,
            "grape": blends.get(bottle_id),
        }

    return cleaned(tables, "auction", ["", "NULL"], clean_fields)


@cache
def all_cleaned(source):
    return (
        clean_merchant_bottles(source)
        + clean_boutique_bottles(source)
        + clean_auction_bottles(source)
    )


def refresh_cleaned_catalogue(tables):
    cleaned_by_shop = group_by(all_cleaned(tables), "website")
    for shop, raw_rows in group_by(tables.crawled_bottles, "website").items():
        stored_rows = [
            row for row in cleaned_by_shop[shop] if not has_overlong_value(row)
        ]
        yield {
            "website": shop,
            "raw_rows": len(raw_rows),
            "stored_rows": len(stored_rows),
            "rejected_rows": len(cleaned_by_shop[shop]) - len(stored_rows),
            "skipped_rows": len(raw_rows) - len(cleaned_by_shop[shop]),
            "last_raw_id": max(values(raw_rows, "id")),
        } | {
            f"with_{field}": len(values(stored_rows, field))
            for field in ("vintage", "country", "grape")
        }


def cleaning_rule_effects(tables):
    raw_by_id = {row["id"]: row for row in tables.crawled_bottles}
    for shop, rows in group_by(all_cleaned(tables), "website").items():
        for field in FIELDS[:-1]:
            changes = [
                (row["raw_id"], raw_by_id[row["raw_id"]][field], row[field])
                for row in rows
            ]
            rewritten_ids = [
                bottle_id
                for bottle_id, old, new in changes
                if old != new and None not in (old, new)
            ]
            yield {
                "website": shop,
                "field": field,
                "bottles": len(rows),
                "rewritten": len(rewritten_ids),
                "emptied": sum(
                    old is not None and new is None for _, old, new in changes
                ),
                "filled": sum(
                    old is None and new is not None for _, old, new in changes
                ),
                "example_id": min(rewritten_ids, default=None),
            }


def stream_clean_bottles(tables):
    valid_rows = [
        row
        for row in all_cleaned(tables)
        if row["url"] is not None and not has_overlong_value(row)
    ]
    return newest(valid_rows, ["website", "url"], ["raw_id"])


def bulk_append_early_bottles(tables):
    yield from (
        {"appended": False} | only(row, FIELDS) for row in tables.crawled_bottles
    )
    column_mapping = {
        "pays": "country",
        "millesime": "vintage",
        "cepage": "grape",
        "degre_alcool": "alcool",
        "classement": "ranking",
    }
    for legacy_row in tables.early_bottles:
        row = {
            column_mapping.get(name, name): value
            for name, value in legacy_row.items()
            if value not in NULL_TOKENS
        }
        yield {"appended": True} | only(row, FIELDS) | {
            "winery": row.get("domaine") or row.get("producteur")
        }


def missing_value_profile(tables):
    metric_by_token = {
        None: "nulls",
        "": "blanks",
        "None": "none_texts",
        "NULL": "null_texts",
        "empty": "empty_texts",
        "-": "dashes",
    }
    for shop, rows in group_by(tables.crawled_bottles, "website").items():
        for field in FIELDS[:-1]:
            trimmed = [trim(row[field]) for row in rows]
            populated = [text for text in trimmed if text not in metric_by_token]
            yield {
                metric: trimmed.count(token)
                for token, metric in metric_by_token.items()
            } | {
                "website": shop,
                "field": field,
                "filled": len(populated),
                "distinct_filled": len(set(populated)),
                "max_chars": max(map(len, values(rows, field)), default=None),
            }


def measures(row):
    size_match = re.fullmatch(
        r"([0-9]+(?:\.[0-9]+)?)(l|cl|)", compact(row["bottle_size"]).lower()
    )
    litres = (
        size_match
        and float(size_match[1]) / (1 if size_match[2] == "l" else 100)
        or None
    )
    alcohol_match = re.fullmatch(
        r"([0-9]+(?:\.[0-9]+)?)([%°].*)?", compact(row["alcool"])
    )
    return {
        "id": row["id"],
        "price_eur": price(row["price"]),
        "litres": litres,
        "alcohol_percent": alcohol_match and float(alcohol_match[1]),
        "vintage_year": year(compact(row["vintage"])),
        "price_per_litre": price(row["price"])
        and litres
        and price(row["price"]) / litres,
    }


def typed_bottle_measures(tables):
    return map(measures, tables.crawled_bottles)


def normalize_missing_values(rows):
    return [row | {field: present(row[field]) for field in FIELDS} for row in rows]


def visits(source):
    """Yield the normalized rows for each (website, url) key, oldest first."""
    keyed_rows = [
        row
        for row in source.crawled_bottles
        if None not in (row["website"], row["url"])
    ]
    for (shop, url), rows in group_by(
        sorted(keyed_rows, key=lambda row: row["id"]), "website", "url"
    ).items():
        yield [
            row | {"website": shop, "url": url}
            for row in normalize_missing_values(rows)
        ]


@cache
def offers(source):
    return [rows[-1] for rows in visits(source)]


def lowercase_fields(rows, *fields):
    return [row | {field: lower(row[field]) for field in fields} for row in rows]


def fill_missing_country(tables):
    rows = normalize_missing_values(
        row for row in tables.crawled_bottles if row["website"] == "boutique"
    )
    countries_by_region = {
        region: values(group, "country")
        for region, group in group_by(
            lowercase_fields(rows, "region"), "region"
        ).items()
    }
    for row in rows:
        result = only(row, ["id", "region", "country", "support"]) | {
            "source": "given" if row["country"] else "unknown"
        }
        if (
            not row["country"]
            and row["region"]
            and (countries := countries_by_region[row["region"].lower()])
        ):
            result |= {
                "country": most_common_value(countries),
                "source": "inferred",
                "support": countries.count(most_common_value(countries))
                / len(countries),
            }
        yield result


def upsert_offer_catalogue(tables):
    for rows in visits(tables):
        crawl_stats = {
            "first_id": rows[0]["id"],
            "last_id": rows[-1]["id"],
            "sightings": len(rows),
        }
        yield {
            field: [None, *values(rows, field)][-1] for field in FIELDS
        } | crawl_stats


def offer_price_history(tables):
    for rows in visits(tables):
        priced_rows = [row for row in rows if price(row["price"])]
        periods = [
            (amount, list(run))
            for amount, run in groupby(priced_rows, lambda row: price(row["price"]))
        ]
        for index, (amount, run) in enumerate(periods):
            yield only(run[0], ["website", "url"]) | {
                "period_no": index + 1,
                "price": amount,
                "previous_price": periods[index - 1][0] if index else None,
                "from_id": run[0]["id"],
                "until_id": (
                    periods[index + 1][1][0]["id"] if index + 1 < len(periods) else None
                ),
                "sightings": len(run),
            }


def product_identity_clusters(tables):
    rows_by_id = {
        row["id"]: row for row in normalize_missing_values(tables.crawled_bottles)
    }
    edges = [
        (group[0]["id"], row["id"])
        for field in ("url", "website_id")
        for key, group in group_by(rows_by_id.values(), "website", field).items()
        for row in group
        if None not in key
    ]
    for component in families(rows_by_id, edges):
        urls = {rows_by_id[bottle_id]["url"] for bottle_id in component} - {None}
        product = {
            "product_id": min(component),
            "sightings": len(component),
            "urls": len(urls),
        }
        yield from ({"id": bottle_id} | product for bottle_id in component)


def price_outliers(tables):
    priced_rows = [
        row
        for row in lowercase_fields(offers(tables), "appellation")
        if row["appellation"] and price(row["price"])
    ]
    for appellation, rows in group_by(priced_rows, "appellation").items():
        median = statistics.median_low(price(row["price"]) for row in rows)
        for row in rows if len(rows) >= 5 else ():
            if not median / 8 <= (amount := price(row["price"])) <= median * 8:
                outlier = {
                    "id": row["id"],
                    "appellation": appellation,
                    "price": amount,
                    "median_price": median,
                }
                yield outlier | {
                    "peers": len(rows),
                    "direction": "high" if amount > median else "low",
                }


def drinking_windows(tables):
    exploded_rows = []
    for row in offers(tables):
        text = row["apogee"] or row["garde"] or ""
        years = [
            int(token)
            for token in re.findall("[0-9]+", text)
            if len(token) == 4 and 1900 <= int(token) <= 2100
        ]
        if (
            len(years) == 1
            and "jusqu" in text.lower()
            and 1900 <= (year(row["vintage"]) or 0) <= years[0]
        ):
            years.append(year(row["vintage"]))
        for calendar_year in (
            range(min(years), max(years) + 1) if len(years) > 1 else ()
        ):
            exploded_rows.append(
                {
                    "year": calendar_year,
                    "color": lower(row["color"]),
                    "first": calendar_year == min(years),
                    "last": calendar_year == max(years),
                }
            )
    for (calendar_year, color), rows in group_by(
        exploded_rows, "year", "color"
    ).items():
        boundary_counts = {
            "opening": sum(values(rows, "first")),
            "closing": sum(values(rows, "last")),
        }
        yield {
            "calendar_year": calendar_year,
            "color": color,
            "ready": len(rows),
        } | boundary_counts


def catalogue_rollup(tables):
    levels = ["website", "color", "appellation"]
    rows = [
        row | {"price": price(row["price"])}
        for row in lowercase_fields(offers(tables), "color", "appellation", "winery")
    ]
    for depth in range(4):
        for group in group_by(rows, *levels[:depth]).values() if depth else [rows]:
            yield {
                name: group[0][name] if name in levels[:depth] else None
                for name in levels
            } | {
                "depth": depth,
                "offers": len(group),
                "wineries": len(set(values(group, "winery"))),
                "priced": len(values(group, "price")),
                "mean_price": mean(values(group, "price")),
                "max_price": max(values(group, "price"), default=None),
            }


def wine_key(winery, name, ranking, vintage):
    def tokenize(text):
        return re.findall("[a-z0-9]+", plain(text or ""))

    excluded_tokens = tokenize(winery) + tokenize(ranking) + tokenize(vintage)
    name_tokens = [
        token
        for token in tokenize(re.sub(r"\(.*?\)", " ", name or "", flags=re.DOTALL))
        if token not in excluded_tokens
    ]
    key = " ".join(tokenize(winery)), " ".join(name_tokens), year(vintage)
    return None if None in key or "" in key else key


@cache
def wines(source):
    keyed_rows = [
        row
        | {"key": wine_key(row["winery"], row["name"], row["ranking"], row["vintage"])}
        for row in offers(source)
    ]
    return [
        (
            dict(zip(["winery_key", "name_key", "vintage_year"], key))
            | {"wine_id": min(values(rows, "id"))},
            rows,
        )
        for key, rows in group_by(keyed_rows, "key").items()
        if key
    ]


def match_offers_across_shops(tables):
    for wine, rows in wines(tables):
        yield from (
            only(row, ["id", "website"])
            | wine
            | {"shops": len(set(values(rows, "website")))}
            for row in rows
        )


def cross_shop_prices(tables):
    for wine, rows in wines(tables):
        priced_rows = [
            row | {"unit": price(row["price"]) / (measures(row)["litres"] or 0.75)}
            for row in rows
            if price(row["price"])
        ]
        if len(shops := set(values(priced_rows, "website"))) > 1:
            lowest, highest = min(values(priced_rows, "unit")), max(
                values(priced_rows, "unit")
            )
            cheapest = min(
                (row["id"], row["website"])
                for row in priced_rows
                if row["unit"] - lowest <= 1e-6
            )
            yield {
                "wine_id": wine["wine_id"],
                "offers": len(priced_rows),
                "shops": len(shops),
                "lowest": lowest,
                "highest": highest,
                "spread": highest / lowest,
                "cheapest_id": cheapest[0],
                "cheapest_website": cheapest[1],
            }


def golden_wine_records(tables):
    for wine, rows in wines(tables):
        candidates = sorted(
            lowercase_fields(rows, "country", "appellation", "color"),
            key=lambda row: -row["id"],
        )
        candidates = [row | measures(row) for row in candidates]
        value_counts = {
            name: Counter(values(candidates, name))
            for name in ("country", "appellation", "color", "alcohol_percent")
        }
        modes = {
            name: max(counts, key=counts.get, default=None)
            for name, counts in value_counts.items()
        }
        yield wine | modes | {
            "offers": len(rows),
            "websites": sorted(set(values(rows, "website"))),
            "conflicts": sum(len(counts) > 1 for counts in value_counts.values()),
        }


def winery_profiles(tables):
    keyed_rows = [
        row | {"key": row["winery"].lower()}
        for row in normalize_missing_values(tables.crawled_bottles)
        if row["winery"]
    ]
    for key, rows in group_by(keyed_rows, "key").items():
        years = [
            year(row["vintage"]) for row in rows if year(row["vintage"]) is not None
        ]
        prices = list(filter(None, (price(row["price"]) for row in rows)))
        yield {
            "winery_key": key,
            "usual_name": most_common_value(values(rows, "winery")),
            "sightings": len(rows),
            "products": len(set(values(rows, "url"))),
            "shops": len(set(values(rows, "website"))),
            "oldest": min(years, default=None),
            "youngest": max(years, default=None),
            "median_price": statistics.median(prices) if prices else None,
        }


def approx_similar_wineries(tables):
    names = {fold(present(row["winery"]) or "") for row in tables.crawled_bottles} - {
        ""
    }
    return [
        {"name_a": a, "name_b": b, "score": score(a, b)}
        for a, b in find_similar_pairs(names, 95)
    ]


def captures_to_cleaned_catalogue(tables):
    staging = InMemoryTables(tables.folder)
    staging.crawled_bottles = [
        row | {"id": row["capture_id"]} for row in collect_all_shops(tables)
    ]
    raw_by_id = group_by(staging.crawled_bottles, "id")
    cleaned_by_id = {row["raw_id"]: row for row in all_cleaned(staging)}
    fetched_by_id = group_by(usable(tables.product_pages), "capture_id")
    linked_ids = linked_capture_ids(tables)
    for capture_id, (row, *_) in group_by(tables.product_pages, "capture_id").items():
        drop_reasons = {
            "failed": capture_id not in fetched_by_id,
            "no_extractor": row["website"] not in SHOP_EXTRACTORS,
            "unlinked": capture_id not in linked_ids,
            "raw_rejected": capture_id not in raw_by_id,
            "raw_only": row["website"] == "market",
            "clean_rejected": has_overlong_value(cleaned_by_id.get(capture_id, {})),
        }
        outcome = next(filter(drop_reasons.get, drop_reasons), "cleaned")
        fields = only(cleaned_by_id[capture_id] if outcome == "cleaned" else {}, FIELDS)
        yield fields | only(row, ["capture_id", "url", "website"]) | {
            "outcome": outcome
        }
