"""Learn locators for a new or redesigned shop from captured pages of known bottles.

Every text and attribute on a page is a candidate, addressed both by position and by label. A candidate scores one hit
for a field for each bottle whose latest page contains the raw table's value at that address. Older pages are ignored
because their layout may be outdated. The top candidates can be used directly in an extraction profile.
"""

import re
import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from cuverie.functions import text as T
from cuverie.functions.markup import Element, Locator, Page
from cuverie.functions.sql import to_columns, literal, named
from cuverie.operators.extraction import Field
from cuverie.operators.groups import (
    latest_per_group,
    leading,
    lookup_join,
    without_broadcast,
)
from cuverie.plans.offers import OFFER_KEY, get_current_offers
from cuverie.registry import job
from cuverie.schemas import BOTTLE_FIELDS, INT, TEXT, record
from cuverie.sources.captures import IS_USABLE_CAPTURE
from cuverie.sources.tables import load
from cuverie.workspace import materialize, get_parallelism

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELDS = tuple(name for name in BOTTLE_FIELDS if name not in OFFER_KEY)

_PLAIN_NAME_PATTERN = re.compile(r"[\w-]+")

# Attributes that can identify an element, most specific first, mapped to their selector syntax.
_SELECTOR_TEMPLATES = {
    "id": "#{}",
    "itemprop": "[itemprop={}]",
    "name": "[name={}]",
    "class": ".{}",
}

# Labels are only a few words long. Longer text preceding a value is treated as prose.
_MAX_LABEL_LENGTH = 40

_ADDRESS_SCHEMA = record(locator=TEXT, label=TEXT, pick=INT)
_VALUES_SCHEMA = ArrayType(record(value=TEXT, addresses=ArrayType(_ADDRESS_SCHEMA)))
_VALUES_ARROW_TYPE = to_arrow_type(_VALUES_SCHEMA)


def _get_element_selector(element: Element) -> str | None:
    for name, template in _SELECTOR_TEMPLATES.items():
        value = element.attributes.get(name, "")
        identifier = "".join(value.split()[:1]) if name == "class" else value
        if _PLAIN_NAME_PATTERN.fullmatch(identifier):
            return element.tag + template.format(identifier)
    return None


def _get_candidate_locators(page: Page) -> set[tuple[str, str | None]]:
    """Return candidate (locator, label) pairs, using each element's own selector or else its path from an ancestor."""
    selectors, candidates = {}, set()
    for element in page.elements:
        if not _PLAIN_NAME_PATTERN.fullmatch(element.tag):
            continue
        path = (
            f"{selectors[element.parent]}>{element.tag}"
            if element.parent in selectors
            else element.tag
        )
        selectors[element] = selector = _get_element_selector(element) or path
        for name in filter(_PLAIN_NAME_PATTERN.fullmatch, element.attributes):
            candidates.add((f"{path if name == 'class' else selector}@{name}", None))
        labels = [
            page.label_of(index)
            for index in element.own_texts
            if not page.texts[index].isspace()
        ]
        candidates.update(
            (selector, label) for label in labels if 0 < len(label) <= _MAX_LABEL_LENGTH
        )
        if labels:
            candidates.add((selector, None))
    return candidates


def _extract_values_with_addresses(pages: pa.Array) -> pa.Array:
    """Return each page's values, along with every (locator, label, pick) address that extracts them."""
    locator_cache, results = {}, []
    for html in pages:
        page = Page(html.as_py())
        addresses = defaultdict(list)
        for locator, label in sorted(_get_candidate_locators(page), key=str):
            if (locator, label) not in locator_cache:
                locator_cache[locator, label] = Locator(locator, label=label)
            matches = page.read(locator_cache[locator, label])
            for pick, value in enumerate(matches, 1):
                addresses[value].append((locator, label, pick))
            if matches and not label:
                addresses[matches[-1]].append((locator, None, -1))
        results.append(list(addresses.items()))
    return pa.array(results, _VALUES_ARROW_TYPE)


def _normalize_for_matching(text: str) -> str:
    """Normalize case, accents and punctuation, and pad with spaces so that substring checks match whole words."""
    return T.regex_replace(
        T.lower_unaccented(f"concat(' ', {text}, ' ')"), "[^a-z0-9]+", " "
    )


def newest_pages(captures: DataFrame, offers: DataFrame) -> DataFrame:
    """Inner join offers to the ``html`` of their latest usable capture, selected before any HTML is shuffled."""
    usable = captures.where(IS_USABLE_CAPTURE)
    order_by = ["fetched_at", "capture_id"]
    latest = latest_per_group(
        usable.select(*OFFER_KEY, *order_by), OFFER_KEY, order_by
    ).join(offers, list(OFFER_KEY))
    # Parsing a page costs far more than its compressed size suggests, so use its only shuffle to fill all cores.
    num_tasks = get_parallelism(captures.sparkSession)
    pages, latest = (
        df.repartition(num_tasks, "capture_id")
        for df in (usable.select("capture_id", "html"), latest)
    )
    return pages.join(without_broadcast(latest), "capture_id").dropDuplicates(
        ["capture_id"]
    )


def _match_known_values(captures: DataFrame, bottles: DataFrame) -> DataFrame:
    """Return one row per known bottle and field, with the values on its latest page that contain ``wanted``."""
    known_values = ", ".join(
        f"struct('{name}' AS field, {name} AS value)" for name in FIELDS
    )
    known = get_current_offers(bottles, *FIELDS).selectExpr(
        *OFFER_KEY, f"array({known_values}) AS known"
    )
    pages = newest_pages(captures, known)
    extract_values_udf = F.arrow_udf(_extract_values_with_addresses, _VALUES_SCHEMA)
    normalized = pages.withColumn("found", extract_values_udf("html")).withColumns(
        to_columns(
            found=f"transform(found, f -> struct({_normalize_for_matching('f.value')} AS shown, f.addresses))",
            known=f"transform(known, k -> struct(k.field, {_normalize_for_matching('k.value')} AS wanted))",
        )
    )
    matches = "filter(found, f -> contains(f.shown, k.wanted))"
    checks = f"transform(filter(known, k -> k.wanted <> ' '), k -> struct(k.field, k.wanted, {matches} AS holders))"
    matched = normalized.select(
        "website", *named(training="pmod(hash(url), 5) > 0", checks=checks)
    )
    return materialize(matched).selectExpr("website", "training", "inline(checks)")


def propose_locators(
    captures: DataFrame, bottles: DataFrame, top_n: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Return the top locators per shop and field that match the known value on at least ``min_share`` of the pages.

    ``share`` is the hit rate on the training pages and ``held_out_share`` the hit rate on the held-out fifth of URLs.
    ``tightness`` is the value's length as a fraction of the extracted text; below 1, the text needs trimming.
    """
    matches = _match_known_values(captures, bottles)
    keys = ["website", "field"]
    totals = matches.groupBy(*keys).agg(
        *named(pages="count_if(training)", held_out_pages="count_if(NOT training)")
    )
    scores = (
        matches.selectExpr(*keys, "training", "wanted", "inline(holders)")
        .selectExpr(
            *keys,
            "training",
            "length(wanted) / length(shown) AS tightness",
            "inline(addresses)",
        )
        .groupBy(*keys, *_ADDRESS_SCHEMA.names)
        .agg(
            *named(
                hits="count_if(training)",
                held_out_hits="count_if(NOT training)",
                tightness="round(avg(tightness) FILTER (WHERE training), 3)",
            )
        )
    )
    shares = to_columns(
        share="try_divide(hits, pages)",
        held_out_share="try_divide(held_out_hits, held_out_pages)",
    )
    candidates = (
        lookup_join(scores, totals, keys)
        .withColumns(shares)
        .where(f"share >= {min_share}")
    )
    order_by = "share * (1 + tightness) DESC, label NULLS FIRST, length(locator), locator, pick DESC"
    return leading(candidates, keys, order_by, top_n).select(
        *keys,
        "place",
        *_ADDRESS_SCHEMA.names,
        "pages",
        "share",
        "held_out_share",
        "tightness",
    )


def build_profile(proposals: DataFrame, shop: str) -> list[Field]:
    """Build a profile for ``extract`` from the shop's top-ranked proposals, at most one per bottle field."""
    best = proposals.where(f"website = {literal(shop)} AND place = 1").collect()
    return [
        Field(row.field, row.locator, pick=row.pick, label=row.label) for row in best
    ]


@job
def learn_page_locators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the top three locators for each shop and field, without using the built-in layouts."""
    return propose_locators(
        load(spark, data_dir, "product_pages"), load(spark, data_dir, "crawled_bottles")
    )
