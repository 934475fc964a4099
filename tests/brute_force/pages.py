"""Brute-force reference implementations of the captured-page jobs, using the standard library's HTML parser."""

import csv
import io
import json
import re
from datetime import timedelta
from decimal import Decimal
from functools import cache
from html.parser import HTMLParser
from itertools import zip_longest

from tests.brute_force.basics import (
    FIELDS,
    most_common_value,
    group_by,
    newest,
    only,
    has_overlong_value,
    plain,
    trim,
    unquoted,
    values,
)


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.content = []

    def children(self):
        return [item for item in self.content if isinstance(item, Node)]

    def below(self):
        return [node for child in self.children() for node in (child, *child.below())]

    def all_text(self):
        return "".join(
            item if isinstance(item, str) else item.all_text() for item in self.content
        )

    def fits(self, description):
        """Return whether this node matches a selector of the form ``tag[.class...][,name=value]``."""
        selector, _, attribute = description.partition(",")
        tag, *classes = selector.split(".")
        name, _, value = attribute.partition("=")
        has_classes = set(classes) <= set((self.attributes.get("class") or "").split())
        return (
            self.tag == tag
            and has_classes
            and (not name or self.attributes.get(name) == value)
        )

    def find(self, first, *child_selectors):
        matches = [node for node in self.below() if node.fits(first)]
        for selector in child_selectors:
            matches = [
                child
                for node in matches
                for child in node.children()
                if child.fits(selector)
            ]
        return matches


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.node = Node("", {}, None)

    def handle_starttag(self, tag, attrs):
        if (
            tag in ("li", "td", "p")
            and self.node.tag == tag
            or {tag, self.node.tag} <= {"dt", "dd"}
        ):
            self.node = self.node.parent
        self.node.content.append(child := Node(tag, dict(attrs), self.node))
        if tag not in ("br", "img", "input", "meta", "hr", "link"):
            self.node = child

    def handle_endtag(self, tag):
        node = self.node
        while node and node.tag != tag:
            node = node.parent
        self.node = node.parent if node else self.node

    def handle_data(self, data):
        if self.node.tag not in ("script", "style"):
            self.node.content.append(data)


def parse_html(html):
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def texts(nodes):
    return [item for node in nodes for item in node.content if isinstance(item, str)]


def attributes(nodes, name):
    return [node.attributes[name] for node in nodes if name in node.attributes]


def at(items, index=0):
    return items[index] if -len(items) <= index < len(items) else None


def usable(captures, website=None):
    deduplicated = {row["capture_id"]: row for row in captures}.values()
    successful = [
        row
        for row in deduplicated
        if row["http_status"] == 200 and row["html"] is not None
    ]
    return [row for row in successful if website in (None, row.get("website"))]


MERCHANT_LABELS = {
    "Producteur": "winery",
    "Région": "region",
    "Pays": "country",
    "Appellation": "appellation",
    "Couleur": "color",
    "Encépagement": "grape",
    "Environnement": "viticulture",
    "Alcool": "alcool",
    "Buvabilité": "garde",
}
BOUTIQUE_LABELS = {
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
}
AUCTION_LABELS = {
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
}


def market_bottle(page, url):
    size_text = at(texts(page.find("span.badge-color")), -1) or ""
    image_urls = [
        at(attributes(page.find(f"img,id={name}"), "src"))
        for name in ("image-main", "image-0")
    ]
    price_nodes = [
        span
        for div in page.find("div.tarif")
        for span in div.find("span,itemprop=price")
    ]
    return {
        "website_id": at(attributes(page.find("input,name=product"), "value")),
        "name": trim(at(texts(page.find("h1.wine-name")))),
        "vintage": at(texts(page.find("span,itemprop=productionDate"))),
        "winery": at(texts(page.find("span,itemprop=brand"))),
        "country": "france",
        "region": at(texts(page.find("div.breadcrumbs", "ul", "li", "a")), 2),
        "appellation": at(texts(page.find("a.default_color"))),
        "color": at(
            (
                at(attributes(page.find("span.badge-color", "span"), "class")) or ""
            ).split("-"),
            1,
        ),
        "bottle_size": (
            size_text.rpartition("cl")[0].strip() if "cl" in size_text else None
        ),
        "ranking": at(
            attributes(
                page.find("div.rate-stars", "div", "div", "div"), "data-rateit-value"
            )
        ),
        "price": at(attributes(price_nodes, "content")),
        "image": None if None in image_urls else ",".join(image_urls),
        "apogee": trim(at(texts(page.find("div.apogee", "p")), 1)),
        "viticulture": trim(at(texts(page.find("div.culture", "p")), 1)),
        "alcool": trim(at(texts(page.find("div.alcool", "p")), 1)),
        "grape": trim(at(texts(page.find("div.cepages", "h2", "span")), 1)),
        "soil": trim(at(texts(page.find("div.terroir", "h2", "span")), 1)),
    }


def merchant_bottle(page, url):
    name = at(texts(page.find("div.product-name", "h1")))
    price_text = at(texts(page.find("div.product-price", "span.details", "span")), -1)
    price_text = price_text or at(texts(page.find("span.offer-price")))
    value_by_label = dict(
        zip_longest(
            *(texts(page.find("dl.list-group-flush", tag)) for tag in ("dt", "dd"))
        )
    )
    vintage = at(texts(page.find("ul.vintage-box-content", "li.active", "a")))
    image_url = at(attributes(page.find("div.product-full", "img"), "src"))
    return {
        "name": name,
        "vintage": vintage or name and name.split(" ")[-1].replace('"', ""),
        "price": price_text and price_text.split("\xa0")[0].replace(" ", ""),
        "image": image_url
        or at(attributes(page.find("div.product-rotate", "div", "img"), "src")),
        **{
            field: value_by_label.get(label) for label, field in MERCHANT_LABELS.items()
        },
    }


def boutique_bottle(page, url):
    price_text, caption, blend, size_text = (
        at(texts(page.find(*selectors)))
        for selectors in (
            ["span.regular-price"],
            ["div.product-name-1"],
            ["div.product-name-4"],
            ["div.price-box", "span.par_toto"],
        )
    )
    unit_end_indices = [
        i
        for i, c in enumerate(caption or "")
        if c == "l" and caption[i - 1 : i] != "B" and caption[i + 1 : i + 2] != "a"
    ]
    size_suffix = (size_text or "").partition(" Bouteille (")[2]
    pairs = [
        parts
        for text in texts(page.find("ul.colonne1", "li"))
        if len(parts := text.split(" : ")) == 2
    ]
    return {
        "website_id": at(attributes(page.find("input,name=product"), "value")),
        "price": price_text and price_text.replace(" ", "").strip(),
        "image": at(attributes(page.find("img,id=image"), "src")),
        "color": caption and caption[max(unit_end_indices, default=-1) + 1 :].strip(),
        "grape": blend and blend.rpartition(":")[2].strip(),
        "bottle_size": size_suffix.rpartition(")")[0] if ")" in size_suffix else None,
        **{
            field: at([v for label, v in pairs if word in label], -1)
            for word, field in BOUTIQUE_LABELS.items()
        },
    }


def strong_of(entry):
    return at([child for child in entry.children() if child.tag == "strong"])


def join_text(items):
    return "".join(item if isinstance(item, str) else item.all_text() for item in items)


def auction_bottle(page, url):
    entries = [
        (at(texts([strong_of(li)])) or "", li)
        for li in page.find("article.prez-3", "ul", "li")
        if strong_of(li)
    ]
    nodes = {
        field: at([li for label, li in entries if word in label], -1)
        for word, field in AUCTION_LABELS.items()
    }
    raw_values = {field: li and at(texts([li])) for field, li in nodes.items()}
    blend = nodes["grape"]
    image_path = at(attributes(page.find("img.skip-lazy"), "src"))
    try:
        lot_price = int(at(texts(page.find("span,id=input_prix"))).replace(" ", ""))
        unit_price = lot_price / int(raw_values["quantity"].strip().split("\xa0")[0])
    except (AttributeError, ValueError, ZeroDivisionError):
        unit_price = None
    prefixed_fields = ("color", "appellation", "apogee", "winery", "vintage", "ranking")
    return {
        "website_id": re.search("([^/-]*(-[^/-]*)?)[^/]*$", url)[1],
        "name": at(
            texts(
                [h1 for div in page.find("div.description-1") for h1 in div.find("h1")]
            )
        ),
        "image": None if image_path is None else "auction.example" + image_path,
        "bottle_size": at(
            [
                text
                for text in texts(page.find("ul.description-1-legends", "li"))
                if "L" in text
            ],
            -1,
        ),
        "region": raw_values["region"],
        "country": raw_values["country"],
        "viticulture": raw_values["viticulture"]
        and raw_values["viticulture"].replace("\xa0", ""),
        "alcool": raw_values["alcool"] and raw_values["alcool"].partition(" %")[0][1:],
        "grape": blend
        and join_text(
            blend.content[blend.content.index(strong_of(blend)) + 1 :]
        ).strip(),
        "price": unit_price,
        **{
            field: raw_values[field] and raw_values[field][1:]
            for field in prefixed_fields
        },
    }


SHOP_EXTRACTORS = {
    "market": market_bottle,
    "merchant": merchant_bottle,
    "boutique": boutique_bottle,
    "auction": auction_bottle,
}


@cache
def extracted(source, *shops):
    return [
        SHOP_EXTRACTORS[shop](parse_html(row["html"]), row["url"])
        | only(row, ["capture_id", "url", "website"])
        for shop in shops or SHOP_EXTRACTORS
        for row in usable(source.product_pages, shop)
    ]


def fetch_times(captures):
    return {row["capture_id"]: row["fetched_at"] for row in captures}


def collect_market_bottles(tables):
    return extracted(tables, "market")


def collect_merchant_bottles(tables):
    return extracted(tables, "merchant")


def collect_boutique_bottles(tables):
    return extracted(tables, "boutique")


def collect_auction_bottles(tables):
    return extracted(tables, "auction")


def stream_pages_to_raw(tables):
    def format_value(value):
        return (
            f"{Decimal(repr(value)):f}" if isinstance(value, float) else unquoted(value)
        )

    fetched_at_by_id = fetch_times(tables.product_pages)
    return [
        {
            "capture_id": row["capture_id"],
            "fetched_at": fetched_at_by_id[row["capture_id"]],
        }
        | {field: format_value(row.get(field)) for field in FIELDS}
        for row in extracted(tables)
        if not has_overlong_value(row)
    ]


def linked_capture_ids(source):
    reachable = {
        (row["website"], row["url"]) for row in reachable_listing_pages(source)
    }
    links = listing_product_links(source)
    linked_keys = {
        (row["website"], row["product_url"])
        for row in links
        if (row["website"], row["listing_url"]) in reachable
    }
    return {
        row["capture_id"]
        for row in source.product_pages
        if (row["website"], row["url"]) in linked_keys
    }


def collect_all_shops(tables):
    linked_ids = linked_capture_ids(tables)
    return [
        only(row, ["capture_id", *FIELDS])
        for row in stream_pages_to_raw(tables)
        if row["capture_id"] in linked_ids
    ]


def overlong_value_quarantine(tables):
    return [
        only(row, ["capture_id", "website", "url"])
        | {"field": field, "chars": len(value), "value": value}
        for row in extracted(tables)
        for field, value in row.items()
        if has_overlong_value({field: value})
    ]


def extraction_coverage(tables):
    fetch_dates = {
        capture_id: ts.date()
        for capture_id, ts in fetch_times(tables.product_pages).items()
    }
    week_starts = {
        capture_id: day - timedelta(day.weekday())
        for capture_id, day in fetch_dates.items()
    }
    for shop in SHOP_EXTRACTORS:
        rows = extracted(tables, shop)
        for week_start in {week_starts[row["capture_id"]] for row in rows}:
            week_rows = [
                row for row in rows if week_starts[row["capture_id"]] == week_start
            ]
            prior_rows = [
                row for row in rows if week_starts[row["capture_id"]] < week_start
            ]
            for field in set(week_rows[0]) - {"capture_id", "url", "website"}:
                yield {
                    "website": shop,
                    "week_start": week_start,
                    "field": field,
                    "captures": len(week_rows),
                    "filled": len(values(week_rows, field)),
                    "coverage": len(values(week_rows, field)) / len(week_rows),
                    "earlier_coverage": (
                        len(values(prior_rows, field)) / len(prior_rows)
                        if prior_rows
                        else None
                    ),
                }


def collect_cellar_product_json(tables):
    decoder = json.JSONDecoder()
    for row in usable(tables.product_pages, "cellar"):
        raw_json = at(
            attributes(
                parse_html(row["html"]).find("div.tab-pane.active"), "data-product"
            )
        )
        try:
            if not isinstance(json.loads(raw_json), dict):
                continue
        except (TypeError, ValueError):
            continue
        text, offset, product = (
            re.sub(r'("(?:\\.|[^"\\])*")|\s', r"\1", raw_json),
            0,
            {},
        )
        while text[offset + 1 :] not in ("", "}"):
            key, colon_idx = decoder.raw_decode(text, offset + 1)
            value, offset = decoder.raw_decode(text, colon_idx + 1)
            product[key] = (
                value
                if value is None or isinstance(value, str)
                else text[colon_idx + 1 : offset]
            )
        yield from (
            only(row, ["capture_id", "url"]) | {"field": k, "value": v}
            for k, v in product.items()
        )


def collect_cellar_bottles(tables):
    field_mapping = {
        "website_id": "id_product",
        "name": "name",
        "vintage": "millesime",
        "price": "price_amount",
    }
    for (capture_id, url), rows in group_by(
        collect_cellar_product_json(tables), "capture_id", "url"
    ).items():
        product = {row["field"]: row["value"] for row in rows}
        features = {
            item["name"]: item["value"]
            for item in json.loads(product.get("features") or "[]")
            if item
        }
        if product.get("id_product") or product.get("name"):
            yield {
                field: product.get(json_key)
                for field, json_key in field_mapping.items()
            } | {
                "capture_id": capture_id,
                "color": features.get("Couleur"),
                "bottle_size": features.get("Format"),
                "url": url,
                "website": "cellar",
            }


def product_attribute_pairs(tables):
    for row in usable(tables.product_pages):
        page, pairs = parse_html(row["html"]), []
        if row["website"] == "merchant":
            pairs = zip_longest(
                *(
                    map(Node.all_text, page.find("dl.list-group-flush", tag))
                    for tag in ("dt", "dd")
                )
            )
        if row["website"] == "boutique":
            lines = [li.all_text() for li in page.find("ul.colonne1", "li")]
            pairs = [
                line.split(" : ") if len(line.split(" : ")) == 2 else (None, line)
                for line in lines
            ]
        if row["website"] == "auction":
            for li in page.find("article.prez-3", "ul", "li"):
                strong = strong_of(li)
                label = strong and strong.all_text().strip().removesuffix(":")
                pairs.append(
                    (
                        label,
                        join_text(item for item in li.content if item is not strong),
                    )
                )
        for position, (label, value) in enumerate(pairs, 1):
            yield only(row, ["capture_id", "website"]) | {
                "position": position,
                "label": trim(label),
                "value": trim(value),
            }


def unmapped_labels(tables):
    fetched_at_by_id = fetch_times(tables.product_pages)
    for (shop, label), rows in group_by(
        product_attribute_pairs(tables), "website", "label"
    ).items():
        label_map = {
            "merchant": MERCHANT_LABELS,
            "boutique": BOUTIQUE_LABELS,
            "auction": AUCTION_LABELS,
        }[shop]
        if label is not None and not any(
            word == label if shop == "merchant" else word in label for word in label_map
        ):
            capture_ids = set(values(rows, "capture_id"))
            yield {
                "website": shop,
                "label": label,
                "captures": len(capture_ids),
                "first_seen_at": min(map(fetched_at_by_id.get, capture_ids)),
                "usual_value": most_common_value(values(rows, "value")),
            }


def extract_with_profile(tables):
    for row in tables.pages:
        page, origin = (
            parse_html(row["html"] or ""),
            re.match(r"(\w+://[^/?#]+)?", row["url"] or "")[0],
        )
        hrefs = attributes(
            [a for nav in page.find("nav") for a in nav.find("a")], "href"
        )
        yield {
            "page_id": row["page_id"],
            "title": at(texts(page.find("title"))),
            "heading": at(texts(page.find("h1") + page.find("title"))),
            "advert": at(texts(page.find("div.ad"))),
            "article_text": at(
                [article.all_text() for article in page.find("article")]
            ),
            "links": [
                origin + href if href[:1] == "/" != href[1:2] else href
                for href in hrefs
            ],
        }


def collect_grape_list(tables):
    for row in newest(
        usable(tables.grape_pages), ["url"], ["fetched_at", "capture_id"]
    ):
        cells = [
            tr.find("td")[0]
            for tr in parse_html(row["html"]).find("tbody", "tr")
            if tr.find("td")
        ]
        for position, cell in enumerate(cells, 1):
            name = at(texts([child for child in cell.children() if child.tag == "a"]))
            if position > 2 and name not in (None, "↑↑"):
                entry = {
                    "name": name,
                    "code": plain(name).replace(" ", "_"),
                    "variants": at(texts(cell.find("ul", "li"))),
                }
                yield {"url": row["url"], "position": position} | {
                    key: unquoted(text) for key, text in entry.items()
                }


@cache
def listing_product_links(tables):
    link_selectors = {
        "auction": ["a.truncatetype"],
        "market": ["a.no-text-decoration.no_focus"],
        "merchant": ["a.inline-link"],
        "boutique": ["div.product-info", "a"],
        "cellar": ["h3.product-title", "a"],
        "curio": ["span.image_zoom", "a"],
    }
    base_urls = {
        "auction": "https://auction.example",
        "merchant": "https://merchant.example/",
    }
    return [
        only(row, ["capture_id", "website"])
        | {
            "position": position,
            "listing_url": row["url"],
            "product_url": base_urls.get(shop, "") + href,
        }
        for shop, selectors in link_selectors.items()
        for row in usable(tables.listing_pages, shop)
        for position, href in enumerate(
            attributes(parse_html(row["html"]).find(*selectors), "href"), 1
        )
    ]


def next_url(shop, url, page):
    base_url = url.partition("?")[0]
    if shop == "auction":
        href = attributes(page.find("ol.pagingV2", "li")[10].find("a"), "href")[0]
        return f"{url[: url.rfind('/') + 1]}page-{href[href.index('(') + 1 : href.rindex(')')]}.jsp"
    if shop == "market":
        return f"{base_url}?p={attributes(page.find('a.next_page_link'), 'href')[0].split('p=', 1)[1]}"
    if shop == "merchant":
        return f"{base_url}?page={int(texts(page.find('ul.inline-list', 'li.active'))[0]) + 1}"
    if shop == "boutique":
        return f"{base_url}?p={int(texts(page.find('li.current'))[0]) + 1}"
    if shop in ("cellar", "curio"):
        active = page.find("li.active")[0]
        siblings = active.parent.children()
        next_siblings = [
            li for li in siblings[siblings.index(active) + 1 :] if li.tag == "li"
        ]
        return attributes([a for li in next_siblings for a in li.find("a")], "href")[0]
    return None


def listing_next_page(tables):
    for row in usable(tables.listing_pages):
        try:
            next_page_url = next_url(
                row["website"], row["url"], parse_html(row["html"])
            )
        except (IndexError, ValueError):
            next_page_url = None
        yield only(row, ["capture_id", "website", "url"]) | {"next_url": next_page_url}


def reachable_listing_pages(tables):
    edges = group_by(listing_next_page(tables), "website", "url")
    seed_pages = {
        (row["website"], row["url"]) for row in tables.listing_pages if row["is_start"]
    }
    shortest = {page: (0, page[1]) for page in seed_pages & set(edges)}
    changed = True
    while changed:
        changed = False
        for page, (hops, seed) in list(shortest.items()):
            for target in {
                (page[0], row["next_url"]) for row in edges[page]
            } & edges.keys():
                if target not in shortest or (hops + 1, seed) < shortest[target]:
                    shortest[target], changed = (hops + 1, seed), True
    return [
        {"website": shop, "url": url, "hops": hops, "start_url": seed}
        for (shop, url), (hops, seed) in shortest.items()
    ]


def crawl_frontier(tables):
    reachable = {
        (row["website"], row["url"]) for row in reachable_listing_pages(tables)
    }
    links = group_by(listing_product_links(tables), "capture_id")
    frontier = {
        (row["website"], "listing", row["url"])
        for row in tables.listing_pages
        if row["is_start"]
    }
    for page in listing_next_page(tables):
        for link in (
            links[page["capture_id"]]
            if (page["website"], page["url"]) in reachable
            else ()
        ):
            frontier |= {
                (page["website"], "product", link["product_url"]),
                (page["website"], "listing", page["next_url"]),
            }
    for kind in ("listing", "product"):
        frontier -= {
            (row["website"], kind, row["url"])
            for row in usable(getattr(tables, f"{kind}_pages"))
        }
    return [
        {"website": shop, "kind": kind, "url": url}
        for shop, kind, url in frontier
        if url is not None
    ]


def unseen_product_urls(tables):
    stored = set(values(tables.crawled_bottles, "url"))
    captured = set(values(usable(tables.product_pages), "url"))
    fetched_at_by_id = fetch_times(tables.listing_pages)
    for (shop, url), rows in group_by(
        listing_product_links(tables), "website", "product_url"
    ).items():
        if url not in stored:
            yield {
                "website": shop,
                "product_url": url,
                "links": len(rows),
                "first_linked_at": min(
                    fetched_at_by_id[row["capture_id"]] for row in rows
                ),
                "captured": url in captured,
            }


def listing_churn(tables):
    fetched_at_by_id = fetch_times(tables.listing_pages)
    links = []
    for row in listing_product_links(tables):
        url = row["listing_url"]
        section = (
            url[: url.rfind("/") + 1]
            if row["website"] == "auction"
            else url.partition("?")[0]
        )
        links.append(
            row
            | {
                "section": section,
                "month": fetched_at_by_id[row["capture_id"]].date().replace(day=1),
            }
        )
    for (shop, section), rows in group_by(links, "website", "section").items():
        snapshots = sorted(
            (month, set(values(group, "product_url")))
            for month, group in group_by(rows, "month").items()
        )
        for (previous_month, previous_urls), (month, current_urls) in zip(
            snapshots, snapshots[1:]
        ):
            base_row = {
                "website": shop,
                "section": section,
                "month_start": month,
                "previous_month": previous_month,
            }
            for url in previous_urls ^ current_urls:
                yield base_row | {
                    "product_url": url,
                    "movement": "added" if url in current_urls else "removed",
                }


def stream_fetch_health(tables):
    deduplicated = {row["capture_id"]: row for row in tables.product_pages}.values()
    hourly = [
        row | {"hour": row["fetched_at"].replace(minute=0, second=0, microsecond=0)}
        for row in deduplicated
    ]
    for (shop, hour), rows in group_by(hourly, "website", "hour").items():
        statuses = [row["http_status"] for row in rows]
        counts = {
            "usable": len(usable(rows)),
            "throttled": statuses.count(403) + statuses.count(429),
            "unanswered": statuses.count(None),
        }
        other_failures = len(rows) - sum(counts.values())
        yield {
            "website": shop,
            "hour_start": hour,
            "attempts": len(rows),
            "other_failures": other_failures,
        } | counts


def fetch_retry_queue(tables):
    for source in (
        "listing_pages",
        "product_pages",
        "explore_responses",
        "vintage_details",
    ):
        for url, rows in group_by(getattr(tables, source), "url").items():
            attempts = [
                row
                for _, row in sorted(
                    {(r["fetched_at"], next(iter(r.values()))): r for r in rows}.items()
                )
            ]
            success_indices = [
                i
                for i, r in enumerate(attempts)
                if r["http_status"] == 200 and r.get("html", r.get("body")) is not None
            ]
            if failures := len(attempts) - 1 - max(success_indices, default=-1):
                yield {
                    "source": source,
                    "url": url,
                    "failures": failures,
                    "last_status": attempts[-1]["http_status"],
                    "last_tried_at": attempts[-1]["fetched_at"],
                    "last_success_at": (
                        attempts[success_indices[-1]]["fetched_at"]
                        if success_indices
                        else None
                    ),
                }


def read_proxy_csv(tables):
    valid_rows = []
    for row in tables.proxy_lists:
        for fields in list(
            filter(None, csv.reader(io.StringIO(row["csv_text"] or "", newline="")))
        )[1:]:
            host, port = (field.strip(" ") for field in [*fields, ""][:2])
            if host and port.isascii() and port.isdigit():
                valid_rows.append(row | {"endpoint": f"{host}:{port}"})
    for endpoint, rows in group_by(valid_rows, "endpoint").items():
        list_count = len(set(values(rows, "list_id")))
        last_seen_at = max(values(rows, "fetched_at"))
        yield {
            "endpoint": endpoint,
            "records": len(rows),
            "lists": list_count,
            "last_seen_at": last_seen_at,
        }
