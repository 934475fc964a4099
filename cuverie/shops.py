"""Per-shop page layouts for data extraction. To support a new shop, add its layouts here."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from cuverie.functions import text as T
from cuverie.functions import urls
from cuverie.functions.arrays import (
    first,
    label_matches,
    labelled,
    last,
    last_containing,
    last_value_by_label,
    nth,
)
from cuverie.functions.markup import Locator
from cuverie.functions.numbers import format_double, parse_integer, unit_price
from cuverie.functions.sql import literal
from cuverie.operators.extraction import Locators


@dataclass(frozen=True)
class LabelledList:
    """A list of label/value pairs on a page.

    ``entries`` is the SQL expression for the list, and ``words`` maps label keywords to field names. A label matches if
    it contains the keyword, or equals it when ``exact`` is set. If several labels match, the last one is used.
    """

    entries: str
    words: Mapping[str, str]
    exact: bool = False

    def values(self) -> dict[str, str]:
        """Map each field name to an expression that reads its value from the ``entries`` column."""
        return {
            name: last_value_by_label("entries", keyword, self.exact)
            for keyword, name in self.words.items()
        }

    def knows(self, label: str) -> str:
        return (
            "("
            + " OR ".join(
                label_matches(label, keyword, self.exact) for keyword in self.words
            )
            + ")"
        )


@dataclass(frozen=True)
class ProductLayout:
    """Product page locators, with the bottle fields as SQL expressions over ``url``, ``hits`` and ``entries``."""

    locators: Locators
    fields: Mapping[str, str]
    labels: LabelledList | None = None


@dataclass(frozen=True)
class AttributeLayout:
    """Layout for extracting the full text of every (label, value) entry on a product page, including unmapped ones."""

    locators: Locators
    entries: str


@dataclass(frozen=True)
class ListingLayout:
    """Locators for the product links and pagination of a listing page.

    ``next_url`` is an expression over ``url`` and ``pager``, the pager locator's first match. ``root`` is prepended to
    each link, and ``section`` extracts the part of the URL shared by all pages in a section. ``last_page`` is an
    optional locator for the URL of the section's last page.
    """

    links: str
    pager: str
    next_url: str = "pager"
    root: str = ""
    section: Callable[[str], str] = urls.without_query
    last_page: str | None = None


def color_from_caption(caption: str) -> str:
    """Extract the color after the unit's ``l``, ignoring the ``l`` in ``Blanc``: ``75 cl Blanc`` -> ``Blanc``."""
    return T.trim(last(T.regex_split(caption, "(?<!B)l(?!a)")))


def color_from_class(css_class: str) -> str:
    """Extract the color from a CSS class: ``puce-rouge-s`` -> ``rouge``."""
    return nth(T.regex_split(css_class, "-"), 2)


def vintage_from_name(name: str) -> str:
    """Extract the vintage as the last word of the name, with double quotes removed."""
    return T.replace_literal(T.substring_after_last(name, " "), '"', "")


def amount_before_currency(price: str) -> str:
    """Extract the amount before the no-break space and currency, removing spaces used as thousands separators."""
    return T.replace_literal(T.before(price, T.NO_BREAK_SPACE), " ", "")


def size_from_caption(caption: str) -> str:
    """Extract the bottle size from a caption: ``La Bouteille (75 cl)`` -> ``75 cl``."""
    return T.extract_group(caption, r"(?s) Bouteille \((.*)\)")


def text_after_heading(line: str) -> str:
    """Extract the trimmed text after the last colon: ``Cépages : Merlot`` -> ``Merlot``."""
    return T.trim(T.substring_after_last(line, ":"))


def alcohol_before_percent(value: str) -> str:
    """Extract the alcohol percentage from an auction value: `` 13.5 %`` -> ``13.5``."""
    return T.drop_first_character(T.before(value, " %"))


def following_page(current_page: str) -> str:
    """Compute the next page number from the pager's current page."""
    return f"try_add({parse_integer(T.trim(current_page))}, 1)"


# The market shop has a dedicated HTML element for each field.
_MARKET_LAYOUT = ProductLayout(
    locators={
        "website_id": "input[name=product]@value",
        "name": "h1.wine-name",
        "vintage": "span[itemprop=productionDate]",
        "winery": "span[itemprop=brand]",
        "region": "div.breadcrumbs>ul>li>a",
        "appellation": "a.default_color",
        "soil": "div.terroir>h2>span",
        "color": "span.badge-color>span@class",
        "bottle_size": "span.badge-color",
        "grape": "div.cepages>h2>span",
        "viticulture": "div.culture>p",
        "apogee": "div.apogee>p",
        "alcool": "div.alcool>p",
        "price": "div.tarif span[itemprop=price]@content",
        "ranking": "div.rate-stars>div>div>div@data-rateit-value",
        "image": "img#image-main@src",
        "other_image": "img#image-0@src",
    },
    fields={
        "website_id": first("hits.website_id"),
        "name": T.trim(first("hits.name")),
        "vintage": first("hits.vintage"),
        "winery": first("hits.winery"),
        "country": "'france'",
        "region": nth("hits.region", 3),
        "appellation": first("hits.appellation"),
        "color": color_from_class(first("hits.color")),
        "bottle_size": T.trim(T.extract_group(last("hits.bottle_size"), "(?s)^(.*)cl")),
        "price": first("hits.price"),
        "ranking": first("hits.ranking"),
        "image": f"concat({first('hits.image')}, ',', {first('hits.other_image')})",
        # The first text in these boxes is the heading, so take the second.
        **{
            field: T.trim(nth(f"hits.{field}", 2))
            for field in ("soil", "grape", "viticulture", "apogee", "alcool")
        },
    },
)

# Maps the labels in the merchant shop's description list to fields.
_MERCHANT_LABELS = LabelledList(
    entries=labelled("hits.labels", "hits.values"),
    words={
        "Producteur": "winery",
        "Région": "region",
        "Pays": "country",
        "Appellation": "appellation",
        "Couleur": "color",
        "Encépagement": "grape",
        "Environnement": "viticulture",
        "Alcool": "alcool",
        "Buvabilité": "garde",
    },
    exact=True,
)

# The displayed price on a merchant page, which can appear in either of two elements.
MERCHANT_PRICE = T.first_non_empty(last("hits.price"), first("hits.other_price"))

_MERCHANT_LAYOUT = ProductLayout(
    locators={
        "name": "div.product-name>h1",
        "vintage": "ul.vintage-box-content>li.active>a",
        "price": "div.product-price>span.details>span",
        "other_price": "span.offer-price",
        "image": "div.product-full>img@src",
        "other_image": "div.product-rotate>div>img@src",
        "labels": "dl.list-group-flush dt",
        "values": "dl.list-group-flush dd",
    },
    fields={
        "name": first("hits.name"),
        "vintage": T.first_non_empty(
            first("hits.vintage"), vintage_from_name(first("hits.name"))
        ),
        "price": amount_before_currency(MERCHANT_PRICE),
        "image": T.first_non_empty(first("hits.image"), first("hits.other_image")),
        **_MERCHANT_LABELS.values(),
    },
    labels=_MERCHANT_LABELS,
)

# Maps label keywords in the boutique shop's "label : value" lines to fields.
_BOUTIQUE_LABELS = LabelledList(
    entries=f"transform(hits.lines, line -> {T.parse_label_value('line')})",
    words={
        "Nom": "name",
        "Millésime": "vintage",
        "Pays": "country",
        "Région": "region",
        "Appellation": "appellation",
        "Domaine": "winery",
        "Classement": "ranking",
        "garde": "garde",
        "viticulture": "viticulture",
        "alcool": "alcool",
    },
)

_BOUTIQUE_LAYOUT = ProductLayout(
    locators={
        "website_id": "input[name=product]@value",
        "color": "div.product-name-1",
        "bottle_size": "div.price-box>span.par_toto",
        "grape": "div.product-name-4",
        "price": "span.regular-price",
        "image": "img#image@src",
        "lines": "ul.colonne1>li",
    },
    fields={
        "website_id": first("hits.website_id"),
        "color": color_from_caption(first("hits.color")),
        "bottle_size": size_from_caption(first("hits.bottle_size")),
        "grape": text_after_heading(first("hits.grape")),
        "price": T.trim(T.replace_literal(first("hits.price"), " ", "")),
        "image": first("hits.image"),
        **_BOUTIQUE_LABELS.values(),
    },
    labels=_BOUTIQUE_LABELS,
)

_AUCTION_ENTRY = "article.prez-3>ul>li"

# Expressions for the text before and after the label in each auction page entry.
_BEFORE_LABEL = "left(line, instr(line, label) - 1)"
_AFTER_LABEL = "substring(line, instr(line, label) + length(label))"

# Maps keywords in the auction shop's bold entry labels to fields.
_AUCTION_LABELS = LabelledList(
    entries=labelled("hits.labels", "hits.values"),
    words={
        "Région": "region",
        "Country": "country",
        "Couleur": "color",
        "Appellation": "appellation",
        "Apogée": "apogee",
        "Propriétaire": "winery",
        "Millesime": "vintage",
        "Classement": "ranking",
        "Viticulture": "viticulture",
        "Pourcentage": "alcool",
        "Encepagement": "grape",
        "Quantité": "quantity",
    },
)


def _auction_fields() -> dict[str, str]:
    label_values = _AUCTION_LABELS.values()
    nested_texts = (
        f"zip_with(hits.lines, hits.whole_labels, (line, label) -> {_AFTER_LABEL})"
    )
    space_prefixed_fields = (
        "color",
        "appellation",
        "apogee",
        "winery",
        "vintage",
        "ranking",
    )
    return {
        "website_id": urls.lot_id("url"),
        "name": first("hits.name"),
        "country": label_values["country"],
        "region": label_values["region"],
        "bottle_size": last_containing("hits.bottle_size", "L"),
        "grape": T.trim(
            last_value_by_label(labelled("hits.labels", nested_texts), "Encepagement")
        ),
        "viticulture": T.replace_literal(
            label_values["viticulture"], T.NO_BREAK_SPACE, ""
        ),
        "alcool": alcohol_before_percent(label_values["alcool"]),
        "price": format_double(
            unit_price(first("hits.price"), label_values["quantity"])
        ),
        "image": urls.prefix_url("auction.example", first("hits.image")),
        **{
            name: T.drop_first_character(label_values[name])
            for name in space_prefixed_fields
        },
    }


_AUCTION_LINES = {
    "lines": f"{_AUCTION_ENTRY}::all",
    "whole_labels": Locator(">strong::all", each=_AUCTION_ENTRY),
}

_AUCTION_LAYOUT = ProductLayout(
    locators={
        "name": "div.description-1 h1",
        "bottle_size": "ul.description-1-legends>li",
        "price": "span#input_prix",
        "image": "img.skip-lazy@src",
        "labels": Locator(">strong", each=_AUCTION_ENTRY),
        "values": Locator("", each=_AUCTION_ENTRY),
        **_AUCTION_LINES,
    },
    fields=_auction_fields(),
    labels=_AUCTION_LABELS,
)

PRODUCT_LAYOUTS = {
    "market": _MARKET_LAYOUT,
    "merchant": _MERCHANT_LAYOUT,
    "boutique": _BOUTIQUE_LAYOUT,
    "auction": _AUCTION_LAYOUT,
}

ATTRIBUTE_LAYOUTS = {
    "merchant": AttributeLayout(
        {
            "labels": "dl.list-group-flush dt::all",
            "values": "dl.list-group-flush dd::all",
        },
        _MERCHANT_LABELS.entries,
    ),
    "boutique": AttributeLayout(
        {"lines": "ul.colonne1>li::all"}, _BOUTIQUE_LABELS.entries
    ),
    "auction": AttributeLayout(
        _AUCTION_LINES,
        labelled(
            "transform(hits.whole_labels, label -> "
            + T.regex_replace(T.trim("label"), r":\z")
            + ")",
            f"zip_with(hits.lines, hits.whole_labels, (line, label) -> nvl({_BEFORE_LABEL} || {_AFTER_LABEL}, line))",
        ),
    ),
}

# The cellar shop embeds product JSON in an HTML attribute. These define its locator, parsing and field mapping.
CELLAR_DOCUMENT_LOCATOR = "div.tab-pane.active@data-product"
CELLAR_PRODUCT = (
    "from_json(document, 'id_product string, name string, millesime string, price_amount string, "
    "features array<struct<name: string, value: string>>')"
)
_CELLAR_FEATURES = labelled("product.features.name", "product.features.value")
CELLAR_FIELDS = {
    "website_id": "product.id_product",
    "name": "product.name",
    "vintage": "product.millesime",
    "color": last_value_by_label(_CELLAR_FEATURES, "Couleur", exact=True),
    "bottle_size": last_value_by_label(_CELLAR_FEATURES, "Format", exact=True),
    "price": "product.price_amount",
}


def build_page_url(query_param: str, page: str) -> str:
    return f"concat({urls.without_query('url')}, {literal(f'?{query_param}=')}, {page})"


_PAGER_PARENTHESIZED_TEXT = T.extract_group("pager", r"(?s)\((.*)\)")

LISTING_LAYOUTS = {
    "auction": ListingLayout(
        links="a.truncatetype@href",
        pager="ol.pagingV2>li:nth-of-type(11) a@href",
        next_url=f"concat({urls.folder('url')}, 'page-', {_PAGER_PARENTHESIZED_TEXT}, '.jsp')",
        root="https://auction.example",
        section=urls.folder,
    ),
    "market": ListingLayout(
        links="a.no-text-decoration.no_focus@href",
        pager="a.next_page_link@href",
        next_url=build_page_url("p", T.extract_group("pager", "(?s)p=(.*)")),
    ),
    "merchant": ListingLayout(
        links="a.inline-link@href",
        pager="ul.inline-list>li.active",
        next_url=build_page_url("page", following_page("pager")),
        root="https://merchant.example/",
    ),
    "boutique": ListingLayout(
        links="div.product-info>a@href",
        pager="li.current",
        next_url=build_page_url("p", following_page("pager")),
    ),
    "cellar": ListingLayout(
        links="h3.product-title>a@href", pager="li.active~li a@href"
    ),
    "curio": ListingLayout(links="span.image_zoom>a@href", pager="li.active~li a@href"),
}
