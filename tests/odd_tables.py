"""Small input tables covering edge cases. All data, including the malformed pages and proxies, is synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cuverie.schemas import BOTTLE_FIELDS, TABLE_SCHEMAS

NBSP = "\xa0"
MISSING_VALUES = [None, "", " ", "None", "NULL", "empty", f"{NBSP}NULL\t"]

BLENDS = [
    "70% Merlot, 30% Cabernet Franc",
    "Merlot 70%, Syrah 30%",
    "Merlot (70%) env.",
    "Merlot (12,5 %), Malbec (87.5%)",
    "30 à 41% Savagnin",
    "30-40% Savagnin",
    "60% Syrah et 40% Grenache",
    "60% Cabernet-Sauvignon - 40% Merlot",
    "12,5% mourvèdre, 87,5% syrah",
    "33,3% Merlot,33,3% Cot,33,4% Auxerrois",
    "50% Merlot ? 50% Malbec",
    "melon-de-bourgogne",
    "30 à 40% Savagnin 60 à 70% chardonnay",
    "Merlot %",
    "100%",
    "%",
    "Merlot,,Syrah,",
    "70% Merlot 20% cabernet sauvgnon 10% Petit verdot",
    "Clairette 40% Grenache 30% bourboulenc",
    "Merlot (vieilles vignes)",
    "(rien)",
    ") Merlot (",
    "70% X 30% Y 5",
    "50% Merlot % 50% Cot",
    f"80ù{NBSP}Mer\tlot 20ù Cab. Franc assemblage de 3 ans",
    "0% Merlot",
    "60% Merlot, 60% Malbec",
    "60% Merlot, Malbec",
    "123456789012% Merlot, 1% Cot",
    "pineau d'aunis; GEWÜRZTRAMINER/Œillade weiß",
    "Gewu\N{COMBINING DIAERESIS}rztraminer",
    "100% 葡萄 🍇",
    "50% Merlot\n50% Cot",
    "...",
    "12,5 % https://a.example/g/cepage_Pinot-noir.jsp, http://a.example/cepage_a_b.jsp/cepage_c.jsp",
    "40% de https://a.example/cepage_x1.jsp https://a.example/cepage_gamay.jsp",
    "1% Muscat " * 40,
    ", ".join(
        [
            "Mondeuse blanche de la vallée haute, vendangée tard et élevée longtemps en vieux fûts de chêne"
        ]
        * 2
    ),
    "Mondeuse blanche de la vallée haute vendangée tard et élevée longtemps en vieux fûts de chêne",
    "Mondeuse blanche de la vallée haute vendangée tôt et élevée longtemps en vieux fûts",
]

VALUE_CHOICES = {
    "website": ["auction"] * 6
    + ["boutique"] * 6
    + ["merchant", "merchant", "market", " auction", "Auction", "other"],
    "website_id": [str(number) for number in range(150)],
    "name": [
        "Château Œuf Cuvée Haute 2015",
        "Cuvée Haute",
        "CHATEAU OEUF cuvee haute (75cl) Grand Cru 2015",
        "Clos d'En Haut (150cl) (CBO 6) 2016",
        "Clos (28cl) (29cl) Bas (Cbo) (cBo",
        "Mas None NULL Rouge (sans fin 2016",
        "2015",
    ],
    "vintage": ["2015"] * 5
    + ["2016", "NM", " 2015", "20 15", "02015", "1899", "２０１５"],
    "winery": ["Château Œuf"] * 4
    + [
        "CHÂTEAU ŒUF",
        "Cha\N{COMBINING CIRCUMFLEX ACCENT}teau Œuf",
        "Château Œuff",
        "Chateau-Oeuf.",
        "Mas d'Or",
        "&",
    ],
    "country": ["France", "france", "Italie", None, None],
    "region": [
        " Japon - Honshu - Miyagi",
        "Etats-Unis - etats-unis",
        "Rhône-Alpes",
        "Afrique du SUD - Cap",
        " Autres régions",
        "Chili - autres régions",
        "Languedoc-Roussillon",
        "JURA",
        "Jura",
        "côte d'or - ",
    ],
    "appellation": ["Médoc"] * 5 + ["MÉDOC", "Medoc", "Fitou"],
    "soil": ["argile"] * 12 + ["é" * 400],
    "color": ["Rouge", "rouge", "Blanc", "Rosé", "rose", "Ambré"],
    "bottle_size": [
        "0.75L",
        "1.5L",
        "0.29L",
        "75 cl",
        "150cl",
        "300 CL",
        "37,5 cl",
        "75",
        "0 cl",
        "5cl",
        "Lot mixte",
    ],
    "grape": BLENDS,
    "viticulture": ["-", " - ", "agriculture biologique ", "vin d'artisan", "null"],
    "apogee": [
        "2025-2031",
        "2031 / 2025 / 2028",
        "JUSQU en 2030",
        "jusqu en 2010",
        "dès 2020",
        "20250-2030",
        "2020-2020",
    ],
    "garde": ["5 à 10 ans", "de 1899 à 2101", "de 2098 à 2100", "jusqu'en 2016"],
    "alcool": ["13,5%", "14°", "13", "12.5 % vol.", "13,50", "%", "0", "fort", "13\n"],
    "price": [
        "10",
        "10,0",
        "10.00",
        "12,5",
        f"1{NBSP}250,50 €",
        "80",
        "80,01",
        "1.25",
        "0",
        "0,1",
        "-5",
        "1.250,00",
        "1e3",
    ],
    "ranking": ["Grand Cru", "4.5", "Haute", None, None, None],
    "image": ["a.jpg", "b.jpg,c.jpg"],
    "url": ["https://shop.example/hot"] * 60
    + [f"https://shop.example/{n}" for n in range(90)]
    + ["l'url", "l url"],
}


def make_timestamp(minutes=0, days=0):
    return datetime(2024, 1, 28, 23, 30, tzinfo=timezone.utc) + timedelta(
        days=days, minutes=minutes
    )


def crawled_bottles():
    rng = random.Random(7)
    rows = [
        {
            name: rng.choice(
                MISSING_VALUES if rng.random() < 0.12 else VALUE_CHOICES[name]
            )
            for name in BOTTLE_FIELDS
        }
        for _ in range(500)
    ]
    rows += [
        {"website": shop, "grape": blend, "url": blend[:9]}
        for shop in ("auction", "boutique")
        for blend in BLENDS
    ]
    rows += [
        {
            "website": "chain",
            "url": f"u{step // 2}",
            "website_id": f"u{(step + 1) // 2}",
        }
        for step in range(40)
    ]
    rows += [
        {},
        {"url": "without a shop"},
        rows[0],
        {"website": "merchant", "url": "long", "soil": "é" * 401},
    ]
    return [row | {"id": 3 * index - 9} for index, row in enumerate(rows)]


def early_bottles():
    base_row = {
        "name": "Vin d'ici",
        "pays": " France",
        "domaine": "empty",
        "producteur": "Mas",
        "cepage": "A|B",
    }
    return [
        base_row,
        base_row,
        {},
        {
            "name": "None",
            "domaine": "Clos",
            "producteur": "Mas",
            "price": " ",
            "note_wa": "90",
        },
    ]


def business_grape():
    entries = [
        ("Merlot", "Ancien", True),
        ("MERLOT.", " Sémillon-rouge ,, merlot", True),
        ("Merlot", "Pressac", False),
        ("Malbec", "Cot,Auxerrois", True),
        ("Auxerrois", "Pinot_auxerrois", True),
        ("Pinot Gris", "pinot auxerrois", True),
        ("Cabernet Franc", None, True),
        ("Cabernet Sauvignon", ",", True),
        ("Gewürztraminer", "", True),
        ("Muscat Blanc à Petits Grains", "Muscat", True),
        ("Pineau d'Aunis", "Chenin noir", True),
        ("Syrah", "Shiraz", None),
        ("Savagnin", None, False),
        (None, "Orphelin", True),
        (" . ", "Vide", True),
    ]
    return [
        dict(zip(["id", "name", "variants", "verified"], (grape_id, *entry)))
        for grape_id, entry in enumerate(entries)
    ]


def captures(pages):
    """Build capture rows from (website, url, html[, column overrides]) tuples, duplicating the first row."""
    rows = [
        {
            "capture_id": index,
            "website": shop,
            "url": url,
            "html": html,
            "http_status": 200,
            "is_start": False,
        }
        | {"fetched_at": make_timestamp(minutes=7 * index, days=index % 3 * 6)}
        | dict(*overrides)
        for index, (shop, url, html, *overrides) in enumerate(pages, 1)
    ]
    return rows + rows[:1]


def make_auction_page(price, quantity, extra_html=""):
    return f"""<div class="x description-1"><div><h1>L&#39;Œuf &amp; fils<small>x</small></h1></div>
        <ul class='description-1-legends'><li>Lot de 3<li>0.75L<li>Rouge</ul></div>
        <!-- <span id="input_prix">1</span> --><img src="/a.jpg" class="skip-lazy"><span id=input_prix>{price}</span>
        <article class="prez-3"><ul><li><strong>Quantit&eacute; :</strong> {quantity}&nbsp;Bouteilles</li>
        <li><strong>Pays/Région :</strong> Jura</li><li><strong>Couleur :</strong> Blanc</li><li>sans titre</li>
        <li><strong>Couleur : </strong></li><li><strong>Viticulture :</strong>&nbsp;Bio&#160;</li>
        <li><strong>Pourcentage alcool :</strong> 12.5 % vol</li><li><strong>Niveau :</strong> bas</li>
        <li>vu <strong>Encepagement :</strong> 60% <a href="/g">Cot</a>, 40% <b>Merlot </li>{extra_html}</ul></article>"""


def make_cellar_page(document):
    inactive_tab = '<div class="tab-pane" data-product="{&quot;no&quot;:1}"></div>'
    return f'{inactive_tab}<div data-product="{escape(document)}" class="active fade tab-pane"></div>'


def product_pages():
    market_html = """<SCRIPT>var a = "<h1 class='wine-name'>no</h1>";</SCRIPT>
        <H1 CLASS="wine-name">&nbsp;Vin d'ici <i>x</i></H1>
        <input name="related_product" value="0"><input value='7>8' name="product">
        <div class="breadcrumbs"><ul><li><a>A</a></li><li><a></a></li><li><a>B</a></li><li><a>Jura</a></li></ul></div>
        <span class="badge-color"><span class="puce-rouge-s"></span>rouge</span>
        <span class="badge-color"> 75 cl clos</span>
        <aside><span itemprop="price" content="9"></span></aside>
        <div class="tarif"><p><span content="24.1" itemprop="price"></span></div><img id="image-main" src="a.jpg">
        <div class="apogee"><p>Apogée<br> 2030 </p></div><div class="alcool"><p>Alcool</p></div>
        <div class="terroir"><h2><span>Terroir</span><span>{soil}</span></h2></div>"""
    merchant_html = """<div class="product-name"><h1>Mas "Haut 2011"</h1></div>
        <span class="offer-price">1 250,5&nbsp;€</span>
        <div class="product-full"><img src=""></div><div class="product-rotate"><div><img src="r.jpg"></div></div>
        <dl class="list-group-flush">
        <dt>Pays<dd> France <dt>Pays d'origine<dd>Chili<dt>Couleur<dd>Rouge<dt>Couleur</dl>"""
    boutique_html = """<div class="product-name-1">75 cl Blanc </div><div class="product-name-4">a : b : Merlot\n</div>
        <div class="price-box"><span class="regular-price">\n 1 3,10 €\t</span>
        <span class="par_toto">La Bouteille (75 cl) (x)</span></div><ul class="colonne1"><li>Nom : A</li>
        <li>Nom du Domaine : B</li><li>Pays : a : b</li><li>sans valeur</li><li>Garde : 5 ans</li></ul>"""
    document = r"""{ "a": 1.50, "t": "\u00e9 &amp; \"x\"", "n": null,
        "l": [1e3, {"k" : "a, b: }"}], "a": -0, "s": "null", "": true }"""
    features = [
        {"name": "Format", "value": "75"},
        None,
        {"name": "Format", "value": "150"},
    ]
    bottle = {
        "id_product": 7,
        "name": "Vin d'été",
        "millesime": None,
        "price_amount": 9.5,
        "features": features,
    }
    return captures(
        [
            (
                "auction",
                "https://auction.example/lot/L1-2-3-vin.jsp",
                make_auction_page("1 250", 6),
            ),
            (
                "auction",
                "https://auction.example/lot/L1-2-3-vin.jsp",
                make_auction_page("120 000 000", 1),
            ),
            (
                "auction",
                "https://auction.example/lot/seul",
                make_auction_page("1", 3000, "<li><strong>Niveau :</strong> haut"),
            ),
            ("auction", "https://auction.example/lot/", make_auction_page("10", 0)),
            ("auction", "https://auction.example/lot/x", make_auction_page("12,5", 2)),
            (
                "market",
                "https://market.example/l'un",
                market_html.format(soil="é" * 400) + '<img id="image-0" src="b.jpg">',
            ),
            (
                "market",
                "https://market.example/long",
                market_html.format(soil="é" * 401),
            ),
            ("market", "https://market.example/vide", ""),
            ("market", "https://market.example/vide", None),
            (
                "market",
                "https://market.example/refus",
                market_html,
                {"http_status": 429},
            ),
            ("market", "https://market.example/refus", None, {"http_status": None}),
            ("merchant", "https://merchant.example/a.html", merchant_html),
            (
                "merchant",
                "https://merchant.example/b.html",
                "<div class='product-name'><h1>Coup&eacute;",
            ),
            ("boutique", "https://boutique.example/a", boutique_html),
            (
                "boutique",
                "https://boutique.example/b",
                "<div class='product-name-1'>Rouge</div>",
            ),
            ("other", "https://market.example/l'un", market_html),
            *(
                ("cellar", "https://cellar.example/a", make_cellar_page(text))
                for text in (
                    document,
                    "{}",
                    "[1]",
                    '{"a":1',
                    '{"a":1} x',
                    '{"a":1}{"b":2}',
                )
            ),
            ("cellar", "https://cellar.example/b", "<p>rien"),
            (
                "cellar",
                "https://cellar.example/c",
                make_cellar_page(json.dumps(bottle)),
            ),
            (
                "curio",
                "https://curio.example/l'un",
                "<body><h1> L&#39;un\xa0</h1><div><p>non</p></div><p> 9 € </p>",
            ),
            (
                "curio",
                "https://curio.example/deux",
                "<body><!-- <h1>ancien</h1> --></body>",
            ),
            ("curio", "https://curio.example/long", f"<h1>{'é' * 401}</h1>"),
            ("curio", "https://curio.example/perdu", "<h1>Perdu</h1>"),
        ]
    )


def listing_pages():
    def make_auction_listing(next_page, *links):
        pager = (
            "<li><a href='javascript:go(1)'>1</a>" * 10
            + f"<li><a href='javascript:go({next_page})'>&gt;</a>"
        )
        return f"<ol class='pagingV2'>{pager}</ol>" + "".join(
            f"<a class='truncatetype' href='{x}'>v</a>" for x in links
        )

    def make_market_listing(*links):
        anchors = "".join(
            f'<a href="https://market.example/{x}" class="no_focus no-text-decoration">v</a>'
            for x in links
        )
        pager = '<a class="next_page_link" href="/s?dir=asc&amp;p=2">Suite</a>'
        return f'{pager}<a class="no_focus" href="/no">+</a>{anchors}'

    def make_curio_listing(next_page, last_page, *products):
        link_template = (
            '<span class="image_zoom"><a href="https://curio.example/{}"></a></span>'
        )
        links = "".join(map(link_template.format, products))
        pager = "".join(
            f'<li><a href="https://curio.example/t{suffix}">x</a></li>'
            for suffix in (next_page, last_page)
        )
        return f'{links}<ul class="pagination"><li class="active">1</li>{pager}</ul>'

    start_flag = {"is_start": True}
    section_url = "https://auction.example/s/"
    cellar_html = """<ul><li><a href="before">1</a></li><li class="active"><a href="#">2</a></li><li>…</li>
        <li><a href="https://cellar.example/s?page=3">3</a></li></ul><h3 class="product-title"><a href="c">v</a></h3>"""
    return captures(
        [
            (
                "auction",
                section_url + "b.jsp",
                make_auction_listing(
                    2, "/lot/L1-2-3-vin.jsp", "/lot/absent", "/lot/absent"
                ),
                start_flag,
            ),
            ("auction", section_url + "a.jsp", None, start_flag | {"http_status": 503}),
            ("auction", section_url + "a.jsp", make_auction_listing(2)),
            (
                "auction",
                section_url + "page-2.jsp",
                make_auction_listing(3, "/lot/seul"),
            ),
            (
                "auction",
                section_url + "page-2.jsp",
                make_auction_listing(4, "/lot/L1-2-3-vin.jsp"),
            ),
            ("auction", section_url + "page-3.jsp", make_auction_listing(4)),
            (
                "auction",
                section_url + "page-4.jsp",
                make_auction_listing(2, "/lot/seul"),
                {"fetched_at": make_timestamp(days=70)},
            ),
            ("auction", section_url + "page-9.jsp", make_auction_listing(2, "/lot/x")),
            (
                "market",
                "https://market.example/s",
                make_market_listing("l'un", "long", "refus"),
                start_flag,
            ),
            (
                "market",
                "https://market.example/s?p=2",
                make_market_listing("vide"),
                {"http_status": 404},
            ),
            (
                "merchant",
                "https://merchant.example/s?page=7",
                "<ul class='inline-list'><li class='active'> 7 </ul>",
            ),
            (
                "merchant",
                "https://merchant.example/s",
                "<a class='inline-link' href='a.html'>v</a>",
                start_flag,
            ),
            (
                "boutique",
                "https://boutique.example/s",
                "<li class='current'>fin</li>",
                start_flag,
            ),
            (
                "boutique",
                "https://boutique.example/t",
                "<div class='product-info'><a href='https://shop.example/1'>v</a>",
            ),
            ("cellar", "https://cellar.example/s?page=2", cellar_html),
            (
                "cellar",
                "https://cellar.example/another-section",
                cellar_html,
                start_flag,
            ),
            ("cellar", "https://cellar.example/s?page=3", cellar_html),
            (
                "curio",
                "https://curio.example/s",
                "<ul><li class='active'>1</li></ul><ul><li><a href='x'>x</a></ul>",
            ),
            ("other", "https://other.example/s", cellar_html, start_flag),
            (
                "curio",
                "https://curio.example/t",
                make_curio_listing("?page=2", "?a=1&amp;page=9", "l'un", "long"),
                start_flag,
            ),
            (
                "curio",
                "https://curio.example/t?page=2",
                make_curio_listing("?page=3", "?page=12", "l'un"),
            ),
            (
                "curio",
                "https://curio.example/t?page=3",
                make_curio_listing("?page=4", "/17", "deux"),
            ),
            (
                "curio",
                "https://curio.example/t?page=8",
                make_curio_listing("?page=2", "?page=99", "l'un", "perdu"),
            ),
        ]
    )


def grape_pages():
    cells = [
        "<a>Sommaire</a>",
        "<a>Légende</a>",
        "<a>Merlot</a><ul><li>Bigney, Sémillon rouge</li><li>voir</li></ul>",
        "<a>↑↑</a>",
        "<i>sans lien</i><ul><li><a>ailleurs</a></li></ul>",
        "<a></a><a> Œil d&#39;Été St.-Jean</a>",
        "<a>MALBEC</a><ul><li>Côt, malbec</li></ul>",
        "<a>Pineau d'Aunis</a>",
        "<a>Merlot</a>",
    ]
    table_html = (
        "<table><tbody>"
        + "".join(f"<tr><td>{cell}</td><td><a>N</a></td></tr>" for cell in cells)
        + "</tbody></table>"
    )
    stale_html = table_html.replace("Merlot", "Périmé")
    pages = [
        ("a", stale_html, 200, 0),
        ("a", table_html, 200, 0),
        ("a", stale_html, 200, -1),
        ("a", stale_html, 500, 1),
        ("b", None, 200, 0),
    ]
    return [
        {
            "capture_id": index,
            "url": url,
            "html": html,
            "http_status": status,
            "fetched_at": make_timestamp(days=day),
        }
        for index, (url, html, status, day) in enumerate(pages)
    ]


def match(
    vintage_id, amount=10.0, discounted_from=None, rating=4.0, ratings=5, year=2015
):
    style = {
        "name": "Style d'ici",
        "grapes": [{"name": "Cot"}, {}, None],
        "food": ["a, 1]", 0, {"name": "Bœuf"}, {"name": "Bœuf"}, {}, True],
    }
    wine = {
        "name": "Cuvée Haute",
        "type_id": 1,
        "winery": {"name": "Château Œuf"},
        "style": style,
    }
    return {
        "price": {
            "amount": amount,
            "discounted_from": discounted_from,
            "url": ' "a",\r\nb\\ ',
        },
        "vintage": {
            "id": vintage_id,
            "name": f"Vin n°{vintage_id}",
            "year": year,
            "image": {"location": "//img.example/a.png", "variations": {"label": "l"}},
            "statistics": {"ratings_average": rating, "ratings_count": ratings},
            "top_list_rankings": [
                {"rank": 1, "top_list": {"name": "Top"}},
                {"rank": 2},
            ],
            "wine": wine | {"region": {"name": "Jura", "country": {"name": "France"}}},
        },
    }


def make_search_body(*matches):
    return json.dumps({"explore_vintage": {"matches": matches}})


def explore_responses():
    sparse_match = {
        "vintage": {
            "id": 2**62,
            "name": "x" * 401,
            "year": "0",
            "wine": {"name": "", "style": {"grapes": []}},
        }
    }
    image_only_match = {
        "vintage": {
            "id": 0,
            "image": {"variations": {"bottle_medium": "///img.example/b.png"}},
        },
        "price": "",
    }
    responses = [
        (
            "a",
            2,
            200,
            0,
            make_search_body(
                match(1, 9.99, 20),
                match(2, 7.99, 8, ratings=None),
                match(1, 12.0),
                None,
                0,
            ),
        ),
        (
            "a",
            1,
            200,
            -60,
            make_search_body(
                match(1, 30),
                match(3, 15.99, 16, rating=3.5, year=0),
                sparse_match,
                image_only_match,
            ),
        ),
        ("a", 5, 500, 1, make_search_body(match(90))),
        ("a", 5, 200, 2, make_search_body(match(91))[:-1]),
        ("a", 6, 200, 3, make_search_body(match(92)) + " trailing"),
        (
            "a",
            8,
            200,
            0,
            make_search_body(
                match(4, 19.99, 40, rating=4.25), match(5, 19.99, rating=4.25)
            ).replace("4.25", "4.50"),
        ),
        (
            "b",
            1,
            200,
            9,
            make_search_body(
                match(None),
                match(6, 0, 0, rating=0, ratings=0, year="N.V."),
                match(2, 7.0, 8),
            ),
        ),
        ("b", 2, 200, 9, " \n" + make_search_body() + "\n"),
        (
            "b",
            2,
            200,
            0,
            make_search_body(
                match(1, 8.0, 12.8),
                match(7, 7.996, 16, ratings=9),
                match(8, "", rating=""),
            ),
        ),
        ("c", 3, 200, 0, '{"error": "busy"}'),
        ("c", 2, 200, 0, "<html>busy</html>"),
        ("c", 1, None, 0, None),
        ("d", 40000, 200, 0, make_search_body(match(9, 31))),
        ("d", 29999, 200, 0, "[1]"),
        ("e", 0, 200, 0, make_search_body(match(9, 25))),
        ("f", -4, 200, 0, None),
    ]
    return [
        {
            "response_id": index,
            "search_key": key,
            "page_no": page,
            "url": f"https://r.example/{key}'{page}",
        }
        | {"http_status": status, "fetched_at": make_timestamp(minutes), "body": body}
        for index, (key, page, status, minutes, body) in enumerate(responses)
    ]


def vintage_details():
    def make_body(vintage_id, alcohol, *grapes):
        wine = {
            "grapes": [{"name": grape} for grape in grapes],
            "alcohol": alcohol,
            "style": {"acidity": 3.0},
        }
        return json.dumps({"vintage": {"id": vintage_id, "wine": wine}})

    fetches = [
        (200, 9, make_body(1, 14.0, "Cot", None, "Cot", "Merlot")),
        (200, 10, make_body(2, 0, None)),
        (200, 10.01, make_body(4, 12, "Merlot")),
        (200, -0.01, make_body(5, None, "Pineau d'Aunis")),
        (404, 1, make_body(7, 11, "Gamay")),
        (200, 1, make_body(7, 11, "Gamay")[:-3]),
        (200, 1, make_body(None, 11, "Gamay")),
        (200, 0, make_body(1, 13.5, "Cot")),
        (200, 0, make_body(1, 13.25, "Syrah")),
        (200, 19, make_body(6, 12.25).replace("12.25", "1.250e1")),
        (200, 3, None),
        (200, -2000, make_body(7, 11, "Merlot", "CÔT", " ", None, "Sirah")),
    ]
    return [
        {
            "fetch_id": index,
            "url": f"d{index % 4}",
            "http_status": status,
            "fetched_at": make_timestamp(minutes),
            "body": body,
        }
        for index, (status, minutes, body) in enumerate(fetches)
    ]


def label_images():
    fetches = [
        ("a", b"old", 0),
        ("a", b"\x00same", 1),
        ("a", None, 2),
        ("b", b"\x00same", 0),
        ("b", b"", 1),
        ("c", b"old", 0),
    ]
    return [
        {
            "fetch_id": index,
            "url": f"http://img.example/{name}.png",
            "image_bytes": data,
            "fetched_at": make_timestamp(minutes),
        }
        for index, (name, data, minutes) in enumerate(fetches)
    ]


def rating_pages():
    good, blank, unrated = (
        {"rating": rating, "note": note, "created_at": make_timestamp(days=-3)}
        for rating, note in ((4.5, "Bon"), (1.0, NBSP), (None, None))
    )
    pages = [
        ("1", "2015", 1, [good, blank]),
        ("1", "2015", 1, None),
        ("1", "2015", 2, [blank, unrated, None]),
        ("1", "2015", 4, [good]),
        ("1", "2015", 0, [good]),
        ("1", "N.V.", 1, [good]),
        ("6", "N.V.", 1, [unrated]),
        ("6", "N.V.", 2, [good]),
        ("6", "N.V.", 2, []),
        ("6", "N.V.", 3, [good]),
        ("01", "2015", 1, [good]),
        ("7", "2015", 2, [good]),
        ("7", "2015", 2**31 - 1, [good]),
    ]
    return [
        dict(zip(["vintage_ref", "vintage_year", "page_no", "reviews"], page))
        | {"fetch_id": index, "fetched_at": make_timestamp()}
        for index, page in enumerate(pages)
    ]


def app_reviews():
    reviews = [
        (1, "é/=%", "Déçu", 'Ça PLANTE,\r\n"encore" 🍇', None, 1, -150),
        (1, "é/=%", "Déçu", 'Ça PLANTE,\r\n"encore" 🍇', None, 1, -150),
        (1, "é/=%", "Déçu", 'Ça PLANTE,\r\n"encore" 🍇', {"body": None}, 1, -150),
        (1, "", None, "plante2fois l'écran", {"body": ""}, 2, -90),
        (1, "", "", None, {"body": "Merci"}, 5, -28),
        (1, "autre", "encore", " bien ", None, 4, 3),
        (-2, "007", "Bof", "", None, 3, 4),
    ]
    columns = ["app_id", "app_name", "title", "review", "developer_response", "rating"]
    return [
        dict(zip(columns, review)) | {"posted_at": make_timestamp(days=review[-1])}
        for review in reviews
    ]


def proxy_lists():
    csv_texts = [
        '\r\nhost,80\r\n a.example , 080 ,"x,\n""y"",1"\r\n\r\n"b,c.example","80"\r\nA.example,80\r\na.example,080',
        '"h\n1",2\n,80\nalone.example\nd.example,n/a\nd.example,８０\n'
        ' \na.example,080,5" tall\n"q""x",1\ne.example,\t1\n',
        "only,1",
        "",
        None,
    ]
    return [
        {"list_id": index, "fetched_at": make_timestamp(index), "csv_text": text}
        for index, text in enumerate(csv_texts)
    ]


def pages():
    html = """<TITLE>A &amp;amp; B&amp</TITLE><style>h1{}</style><!-- <h1>no</h1> -->
        <nav><ul><li><A HREF="/a?x=1&amp;y">a</A>
        <li><a href=//cdn.example/b>b</a><a>c</a><a href='c'>c</a><a href="/a?x=1&amp;y">a</a></ul></nav>
        <a href="/out">o</a>
        <div class="advert">no</div><div class="big ad"><b>x</b> pub </div>
        <article><p><b>un<br><script>"</article>"</script><p>deux &lt;i&gt;</article><article>second</article>"""
    rows = [
        ("https://h.example:8/p?q", html),
        (None, html),
        ("h.example/p", "<h1><i>x</i></h1><h1>y</h1><article>"),
        ("u", None),
    ]
    return [
        {"page_id": index, "url": url, "html": text}
        for index, (url, text) in enumerate(rows)
    ]


TABLE_BUILDERS = {name: globals()[name] for name in TABLE_SCHEMAS}


def write_table(path: Path, name: str, rows) -> None:
    """Write dict rows to a single Parquet file using the named input table's schema. Rows may omit columns."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name])), path
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables to ``data_dir`` and return its path. Tables not provided are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    return write_tables(
        data_dir, **{name: build() for name, build in TABLE_BUILDERS.items()}
    )
