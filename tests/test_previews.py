"""Compare each preview with a pure Python reference implementation of the same step."""

import csv
import io
import re
from collections import Counter
from decimal import Decimal
from itertools import zip_longest

import pytest

from cuverie.registry import all_jobs
from tests.brute_force import basics, bottles, grapes, pages, ratings
from tests.brute_force.basics import FIELDS, group_by, newest, only
from tests.brute_force.pages import at, attributes, parse_html, texts, usable
from tests.comparing import assert_same_rows, collect_as_dicts

MATCH_KEY = ["response_id", "position"]


def without_size(name, size):
    size_match = re.fullmatch("([0-9.]+)L?", size or "")
    return (
        name.replace(f"({int(float(size_match[1]) * 100)}cl)", "")
        if size_match
        else name
    )


def litres(size):
    if re.search("[0-9] ?L", size):
        return size.replace("L", "")
    return at(
        [
            str(int(amount) / 100)
            for amount in re.findall(r"^\s*(0*[1-9][0-9]*)\s*(?:cl)?$", size)
        ]
    )


def price_each(price, quantity):
    try:
        return int(price.replace(" ", "")) / int(quantity.strip().split("\xa0")[0])
    except (AttributeError, ValueError, ZeroDivisionError):
        return None


def split_boutique_blend(grape):
    tables = basics.InMemoryTables(None)
    tables.crawled_bottles = [{"id": 1, "website": "boutique", "grape": grape}]
    return list(grapes.blend_split_boutique(tables))


# Reference function for each rule preview. It is only called if its first input is not null.
REFERENCE_RULES = {
    "null_tokens": lambda text: None if text in basics.NULL_TOKENS else text,
    "quote_to_space": basics.unquoted,
    "decimal_comma": lambda text: text.replace(",", "."),
    "digits_or_null": lambda text: text if text.isascii() and text.isdigit() else None,
    "clean_alcohol": lambda text: (text if text[-1:].isdigit() else text[:-1]).replace(
        ",", "."
    ),
    "size_to_litres": litres,
    "dash_to_null_title": lambda text: (
        None if text == "-" else basics.title(text).strip()
    ),
    "before_column_value": lambda *row: bottles.extract_name_and_vintage(
        dict(zip(["name", "ranking", "vintage"], row))
    )["name"],
    "strip_size_suffix": without_size,
    "strip_case_note": lambda name: name.partition("(cbo")[0]
    .partition("(Cbo")[0]
    .partition("(CBO")[0],
    "keyword_any": lambda text: bool(
        re.search("sud|ouest|rh[ôo]ne|alpes", text.lower())
    ),
    "url_site_id": lambda url: re.match("[^-]*(-[^-]*)?", url.rpartition("/")[2])[0],
    "clean_grape_text": lambda text: basics.present(text)
    and re.sub("[\xa0\t]", "", text.strip()).replace("ù", "%"),
    "drop_parens_without_percent": lambda text: re.sub(
        r"\(.*\)", lambda match: match[0] * ("%" in match[0]), text
    ),
    "before_marker": lambda text: text.partition("assemblage")[0],
    "char_count": lambda text: text.count("%"),
    "splice_list": lambda text: "|".join(
        token.replace(" et ", "|") if token.count("%") > 1 else token
        for token in re.split(r"(?<!\d),(?!\d)", text)
    ),
    "all_match": lambda text: at(
        [
            not any(row["unsplit"] for row in rows)
            for rows in [split_boutique_blend(text)]
            if rows
        ]
    ),
    "mean_of_range": lambda low, high: str(Decimal(int(low) + int(high)) / 2),
    "title_case": basics.title,
    "fold_key": basics.fold,
    "slug_code": lambda text: basics.plain(text).replace(" ", "_"),
    "absolute_url": lambda href: "https://auction.example" + href,
    "next_page_number": lambda text: int(text) + 1 if text.strip().isdigit() else None,
    "class_token": lambda text: at(text.split("-"), 1),
    "last_token": lambda name: name.rpartition(" ")[2].replace('"', ""),
    "price_text": lambda text: text.partition("\xa0")[0].replace(" ", ""),
    "color_from_caption": lambda text: text.rpartition("cl")[2].strip(),
    "regexp_group": lambda text: at(re.findall(r" Bouteille \((.*)\)", text)),
    "after_last_colon": lambda text: text.rpartition(":")[2].strip(),
    "drop_first_char": lambda text: text[1:],
    "alcohol_before_percent": lambda text: text.partition(" %")[0][1:],
    "unit_price": price_each,
    "strip_leading_slashes": lambda text: "http://" + text.lstrip("/"),
    "format_date_dmy": lambda timestamp: f"{timestamp:%d/%m/%Y}",
}


def part(rows, columns):
    return [only(row, columns) for row in rows]


def shop_pages(tables, shop):
    return [
        ({"capture_id": row["capture_id"]}, parse_html(row["html"]))
        for row in usable(tables.product_pages, shop)
    ]


def web_pages(tables):
    return [
        ({"page_id": row["page_id"]}, parse_html(row["html"] or ""))
        for row in tables.pages
    ]


def to_positioned_rows(key, values):
    return [
        key | {"position": position, "value": value}
        for position, value in enumerate(values, 1)
    ]


def scanned_pages(tables):
    return [
        only(row, ["capture_id", "website", "url"]) | {"chars": len(row["html"])}
        for row in usable(tables.product_pages)
    ]


def followed_links(tables):
    reachable = group_by(pages.reachable_listing_pages(tables), "website", "url")
    links = [
        row
        for row in pages.listing_product_links(tables)
        if (row["website"], row["listing_url"]) in reachable
    ]
    links_by_product = group_by(links, "website", "product_url")
    return [
        row
        for row in scanned_pages(tables)
        if (row["website"], row["url"]) in links_by_product
    ]


def breadcrumbs(tables):
    for key, page in shop_pages(tables, "market"):
        crumbs = texts(page.find("div.breadcrumbs", "ul", "li", "a"))
        yield key | {
            name: at(crumbs, index)
            for name, index in {"first": 0, "second": 1, "third": 2, "last": -1}.items()
        }


def zipped_lists(tables):
    for key, page in shop_pages(tables, "merchant"):
        pairs = zip_longest(
            *(texts(page.find("dl.list-group-flush", tag)) for tag in ("dt", "dd"))
        )
        yield from (
            key | {"position": n, "label": label, "value": value}
            for n, (label, value) in enumerate(pairs, 1)
        )


def all_shops(tables):
    for row in pages.extracted(tables):
        formatted_price = (
            {"price": f"{Decimal(repr(row['price'])):f}"}
            if isinstance(row["price"], float)
            else {}
        )
        yield only(row, ["capture_id", *FIELDS]) | formatted_price


def optional_parts(tables):
    for match in ratings.matches(tables):
        yield only(match, MATCH_KEY) | {
            "has_style": ratings.get(match, "vintage.wine.style") is not None,
            "has_picture": "bottle_medium"
            in (ratings.get(match, "vintage.image.variations") or {}),
            "has_rankings": ratings.get(match, "vintage.top_list_rankings") is not None,
        }


def flat_matches(tables):
    return [
        only(match, [*MATCH_KEY, "page_no", "vintage_id"])
        | ratings.to_export_row(match)
        for match in ratings.matches(tables)
    ]


def short_matches(tables):
    for match, wine in zip(ratings.matches(tables), ratings.load_red_wines(tables)):
        yield only(match, ["vintage_id", "url"]) | only(
            wine, set(wine) - {"img_content", "grapes", "acidity", "alcohol"}
        )


def csv_records(tables):
    for row in tables.proxy_lists:
        records = list(
            filter(None, csv.reader(io.StringIO(row["csv_text"] or "", newline="")))
        )
        for position, fields in enumerate(records[1:], 1):
            yield {
                "list_id": row["list_id"],
                "position": position,
                "host": fields[0],
                "port": at(fields, 1),
            }


def drop_overlong_rows(rows):
    return [row for row in rows if not basics.has_overlong_value(row)]


# Expected rows for each table preview. Columns missing from these rows are not compared.
EXPECTED_TABLES = {
    "scan_table_by_site": lambda t: [
        row for row in t.crawled_bottles if row["website"] == "auction"
    ],
    "overwrite_columns": lambda t: bottles.clean_merchant_bottles(t)
    + bottles.clean_boutique_bottles(t),
    "append_non_null": lambda t: drop_overlong_rows(bottles.clean_boutique_bottles(t)),
    "append_rows": lambda t: [
        row for row in pages.stream_pages_to_raw(t) if row["website"] == "market"
    ],
    "scan_pages": scanned_pages,
    "union_seeds": lambda t: part(
        newest([r for r in t.listing_pages if r["is_start"]], ["website", "url"], []),
        ["website", "url"],
    ),
    "follow_links": followed_links,
    "following_sibling": lambda t: [
        row
        for row in pages.listing_next_page(t)
        if row["website"] in ("cellar", "curio")
    ],
    "html_text_first": lambda t: [
        key | {"value": at(texts(page.find("h1")))} for key, page in web_pages(t)
    ],
    "html_text_all": lambda t: [
        row
        for key, page in web_pages(t)
        for row in to_positioned_rows(
            key, texts([a for nav in page.find("nav") for a in nav.find("a")])
        )
    ],
    "html_attr": lambda t: [
        row
        for key, page in web_pages(t)
        for row in to_positioned_rows(key, attributes(page.find("a"), "href"))
    ],
    "html_descendant_text": lambda t: [
        key | {"value": at([footer.all_text() for footer in page.find("footer")])}
        for key, page in web_pages(t)
    ],
    "nth_element": breadcrumbs,
    "concat_pair": lambda t: part(
        pages.collect_market_bottles(t), ["capture_id", "image"]
    ),
    "zip_lists": zipped_lists,
    "attribute_pivot_exact": lambda t: part(
        pages.collect_merchant_bottles(t),
        ["capture_id", *pages.MERCHANT_LABELS.values()],
    ),
    "attribute_pivot_contains": lambda t: part(
        pages.collect_boutique_bottles(t),
        ["capture_id", *pages.BOUTIQUE_LABELS.values()],
    ),
    "last_value_per_label": lambda t: part(
        newest(
            [
                row
                for row in pages.product_attribute_pairs(t)
                if row["label"] is not None
            ],
            ["capture_id", "label"],
            ["position"],
        ),
        ["capture_id", "label", "position", "value"],
    ),
    "last_containing": lambda t: part(
        pages.collect_auction_bottles(t), ["capture_id", "bottle_size"]
    ),
    "union_sites": all_shops,
    "scan_json_docs": lambda t: part(
        ratings.matches(t), [*MATCH_KEY, "page_no", "vintage_id"]
    ),
    "page_range": lambda t: [
        only(match, [*MATCH_KEY, "vintage_id"])
        | {"in_range": 1 <= match["page_no"] <= 9}
        for match in ratings.matches(t)
    ],
    "key_exists": optional_parts,
    "flatten_matches": flat_matches,
    "collect_names": lambda t: part(
        flat_matches(t), [*MATCH_KEY, "grapes", "top_list_rankings"]
    ),
    "map_lookup": lambda t: part(flat_matches(t), [*MATCH_KEY, "image"]),
    "dedupe_first": ratings.export_vintages_csv,
    "flatten_matches_short": short_matches,
    "json_first_or_default": lambda t: part(
        short_matches(t), [*MATCH_KEY, "title", "winery", "region", "country"]
    ),
    "join_strings": lambda t: part(short_matches(t), [*MATCH_KEY, "food"]),
    "enrich_by_id": lambda t: part(
        ratings.load_red_wines(t), [*MATCH_KEY, "grapes", "acidity", "alcohol"]
    ),
    "catalog_search": lambda t: part(
        ratings.catalogue_search_pages(t), ["vintage_id", "price", "discount_percent"]
    ),
    "review_rows": ratings.export_app_reviews,
    "scan_csv": csv_records,
}


def origin_is_right(row):
    tables = basics.InMemoryTables(None)
    tables.crawled_bottles = [
        dict.fromkeys(FIELDS) | {"id": 1, "website": "auction", "region": row["origin"]}
    ]
    (cleaned,) = bottles.clean_auction_bottles(tables)
    actual = {
        name: basics.unquoted(row[name]) or None for name in ("country", "region")
    }
    return "NULL" in (row["origin"] or "") or actual == only(cleaned, actual)


# Row-level checks for previews with multiple inputs or outputs.
ROW_CHECKS = {
    "split_country_region": origin_is_right,
    "fallback_column": lambda row: row["result"] == (row["main"] or row["other"]),
    "kv_split": lambda row: [row["label"], row["value"]]
    == (
        row["line"].split(" : ")
        if row["line"].count(" : ") == 1
        else [None, row["line"]]
    ),
}


def raw(*fields, shop=None):
    return lambda t: [
        [row[name] for name in fields]
        for row in t.crawled_bottles
        if shop in (None, row["website"])
    ]


def on_pages(shop, *extractors):
    return lambda t: [
        [extract(page) for extract in extractors] for _, page in shop_pages(t, shop)
    ]


def first_text(*selectors):
    return lambda page: at(texts(page.find(*selectors)))


def first_attribute_extractor(name, *selectors):
    return lambda page: at(attributes(page.find(*selectors), name))


def lot_value_extractor(keyword):
    def extract(page):
        labelled = filter(pages.strong_of, page.find("article.prez-3", "ul", "li"))
        return at(
            [
                at(texts([li]))
                for li in labelled
                if keyword in (at(texts([pages.strong_of(li)])) or "")
            ],
            -1,
        )

    return extract


def merchant_price(page):
    return at(
        texts(page.find("div.product-price", "span.details", "span")), -1
    ) or first_text("span.offer-price")(page)


def spellings(tables):
    return [
        [spelling]
        for row in tables.crawled_bottles
        for spelling in grapes.extract_spellings(row)
    ]


def pager_texts(tables):
    for shop, selectors in {
        "merchant": ["ul.inline-list", "li.active"],
        "boutique": ["li.current"],
    }.items():
        yield from (
            [first_text(*selectors)(parse_html(row["html"]))]
            for row in usable(tables.listing_pages, shop)
        )


# Expected inputs for each rule preview, with one entry per occurrence in the source tables.
EXPECTED_INPUTS = {
    "null_tokens": raw("appellation"),
    "decimal_comma": raw("price"),
    "digits_or_null": raw("vintage"),
    "clean_alcohol": raw("alcool"),
    "size_to_litres": raw("bottle_size"),
    "dash_to_null_title": raw("viticulture"),
    "before_column_value": raw("name", "ranking", "vintage"),
    "strip_size_suffix": raw("name", "bottle_size", shop="auction"),
    "keyword_any": raw("region"),
    "split_country_region": raw("region", shop="auction"),
    "url_site_id": raw("url", shop="auction"),
    **dict.fromkeys(["quote_to_space", "strip_case_note"], raw("name")),
    **dict.fromkeys(
        [
            "clean_grape_text",
            "drop_parens_without_percent",
            "before_marker",
            "char_count",
        ],
        raw("grape"),
    ),
    **dict.fromkeys(["splice_list", "all_match"], raw("grape", shop="boutique")),
    **dict.fromkeys(["title_case", "fold_key", "slug_code"], spellings),
    "mean_of_range": lambda t: [
        bounds
        for row in t.crawled_bottles
        for bounds in re.findall(r"([0-9]+)\s*[à-]\s*([0-9]+)\s*%", row["grape"] or "")
    ],
    "absolute_url": lambda t: [
        [row["product_url"].removeprefix("https://auction.example")]
        for row in pages.listing_product_links(t)
        if row["website"] == "auction"
    ],
    "next_page_number": pager_texts,
    "class_token": on_pages(
        "market", first_attribute_extractor("class", "span.badge-color", "span")
    ),
    "last_token": on_pages("merchant", first_text("div.product-name", "h1")),
    "price_text": on_pages("merchant", merchant_price),
    "fallback_column": on_pages(
        "merchant",
        first_attribute_extractor("src", "div.product-full", "img"),
        first_attribute_extractor("src", "div.product-rotate", "div", "img"),
    ),
    "kv_split": lambda t: [
        [line]
        for _, page in shop_pages(t, "boutique")
        for line in texts(page.find("ul.colonne1", "li"))
    ],
    "color_from_caption": on_pages("boutique", first_text("div.product-name-1")),
    "regexp_group": on_pages("boutique", first_text("div.price-box", "span.par_toto")),
    "after_last_colon": on_pages("boutique", first_text("div.product-name-4")),
    "drop_first_char": on_pages("auction", lot_value_extractor("Propriétaire")),
    "alcohol_before_percent": on_pages("auction", lot_value_extractor("Pourcentage")),
    "unit_price": on_pages(
        "auction", first_text("span,id=input_prix"), lot_value_extractor("Quantité")
    ),
    "strip_leading_slashes": lambda t: [
        [
            ratings.get(match, "vintage.image.variations.bottle_medium")
            or ratings.get(match, "vintage.image.location")
        ]
        for match in ratings.matches(t)
    ],
    "format_date_dmy": lambda t: [[row["posted_at"]] for row in t.app_reviews],
}


@pytest.mark.parametrize("job", [*REFERENCE_RULES, *ROW_CHECKS])
@pytest.mark.parametrize("data", ["sample", "odd"])
def test_rule_preview_covers_all_source_inputs(job, data, result, inputs):
    input_counts = Counter()
    for row in result(job, data):
        input_counts[tuple(row.values())[: list(row).index("occurs")]] += row["occurs"]
    assert input_counts == Counter(map(tuple, EXPECTED_INPUTS[job](inputs[data])))


@pytest.mark.parametrize("job", REFERENCE_RULES)
@pytest.mark.parametrize("data", ["odd"])
def test_rule_preview_matches_reference(job, data, result):
    assert result(job, data)
    for row in result(job, data):
        *args, occurrences, actual = row.values()
        assert occurrences >= 1
        assert actual == (
            None if args[0] is None else REFERENCE_RULES[job](*args)
        ), args


@pytest.mark.parametrize("job", ROW_CHECKS)
@pytest.mark.parametrize("data", ["odd"])
def test_multi_column_rule_preview_passes_row_checks(job, data, result):
    assert result(job, data)
    assert not [row for row in result(job, data) if not ROW_CHECKS[job](row)]


@pytest.mark.parametrize("job", EXPECTED_TABLES)
@pytest.mark.parametrize("data", ["sample", "odd"])
def test_table_preview_matches_reference(job, data, result, inputs):
    expected = list(EXPECTED_TABLES[job](inputs[data]))
    assert_same_rows(part(result(job, data), expected[0]), expected)


def test_page_range_bounds_are_inclusive(spark, folders):
    rows = collect_as_dicts(
        all_jobs()["page_range"](spark, folders["odd"], first_page=2, last_page=8)
    )
    in_range_by_page = {row["page_no"]: row["in_range"] for row in rows}
    assert [in_range_by_page[page] for page in (1, 2, 8, 40000)] == [
        False,
        True,
        True,
        False,
    ]


def test_every_preview_is_tested():
    previews = {
        name
        for name, function in all_jobs().items()
        if function.__module__.startswith("cuverie.previews")
    }
    assert previews == {*REFERENCE_RULES, *EXPECTED_TABLES, *ROW_CHECKS}
