"""Test scalar rules with hand-computed examples and fuzzed strings."""

import json
import random
from decimal import Decimal

import pytest

from cuverie import shops
from cuverie.functions import blends, bottles, json_text, numbers, urls
from cuverie.functions import text as T
from cuverie.functions.sql import literal
from cuverie.operators.json_documents import json_members
from cuverie.plans.spellings import with_best_grape
from cuverie.plans.vocabulary import build_grape_matcher
from tests.brute_force import basics, grapes


def boutique_blend(grape):
    components = blends.boutique_components(grape)
    formatted = blends.format_blend(f"{components}.share", f"{components}.grape_name")
    return (
        f"if(array_contains({components}.parse_error, true), 'unreadable', {formatted})"
    )


def auction_blend(grape):
    components = (
        f"({blends.parse_auction_components(blends.clean_auction_blend(grape))})"
    )
    return blends.format_blend(f"{components}.share", f"{components}.grape_name")


def origin(region):
    return "array({country}, {region})".format(**bottles.origin(region))


EXAMPLES = {
    boutique_blend: {
        "70% Merlot, 30% Cabernet Franc": "70_Merlot/30_Cabernet Franc",
        "Merlot 70%, Syrah 30%": "70_Merlot/30_Syrah",
        "Merlot (12.5%)": "12.5_Merlot",
        "30 à 41% Savagnin": "35.5_Savagnin",
        "30-40% Savagnin": "35_Savagnin",
        "0-0% Savagnin": "0_Savagnin",
        "60% Syrah et 40% Grenache": "60_Syrah/40_Grenache",
        "60% Cabernet-Sauvignon - 40% Merlot": "60_Cabernet Sauvignon/40_Merlot",
        "12,5% mourvèdre, 87,5% syrah": "12.5_Mourvèdre/87.5_Syrah",
        "melon-de-bourgogne": "Melon-De-Bourgogne",
        "30 à 40% Savagnin 60 à 70% chardonnay": "unreadable",
        "Merlot %": "unreadable",
        "": None,
    },
    auction_blend: {
        "70% Merlot 20% cabernet sauvgnon 10% Petit verdot": "70_Merlot/20_Cabernet Sauvgnon/10_Petit Verdot",
        "50% cabernet sauvignon, 40% merlot": "50_Cabernet Sauvignon,/40_Merlot",
        "Clairette 40% Grenache 30% bourboulenc": "40_Clairette/30_Grenache",
        "Merlot (70%)": "70_Merlot",
        "Merlot (vieilles vignes)": "Merlot",
        "12,5ù X 30% Y 5": "12.5_X/30_Y",
    },
    origin: {
        " Japon - Honshu - Miyagi": ["Japon", "Honshu"],
        "Etats-Unis - Etats-Unis": ["Etats-Unis", None],
        "Guyane britannique - Demerara-Mahaica": [
            "Guyane Britannique",
            "Demerara-Mahaica",
        ],
        "Languedoc-Roussillon": ["France", "Languedoc-Roussillon"],
        "Rhône-Alpes": ["France", "Rhône-Alpes"],
        "Afrique du Sud - Stellenbosch": ["France", "Afrique du Sud - Stellenbosch"],
        "Autres régions": ["France", None],
        None: [None, None],
    },
    T.title_case: {
        "pineau d'AUNIS": "Pineau D'Aunis",
        "saint-émilion 2nd": "Saint-Émilion 2Nd",
        "": "",
    },
    T.fold: {
        " Œil_de-Perdrix. ": "oeil de perdrix",
        "WEIẞ Ǣ": "weiss ae",
        "Søren": "søren",
    },
    T.slug: {"Saint-Côme St. Jean": "saint-come_st._jean"},
    T.present: {"\N{EM SPACE}None\n": None, " none ": "none"},
    bottles.strength: {
        "13,5%": "13.5",
        "14°": "14",
        "13": "13",
        "12,5 % vol.": "12.5 % vol",
    },
    bottles.without_size: {
        ("X (28cl) (29cl)", "0.29"): "X  (29cl)",
        ("X (75cl)", "Magnum"): "X (75cl)",
    },
    numbers.centilitres_to_litres: {
        "75 cl": "0.75",
        "150cl": "1.5",
        "1000": "10.0",
        "0": None,
        "37,5 cl": None,
    },
    numbers.price_eur: {"1 250,50 €": 1250.5, "0": None, "12.": None, "1e3": None},
    numbers.unit_price: {
        ("1 250", " 5\xa0Bouteilles"): 250.0,
        ("9", "0"): None,
        ("9", "6 Bouteilles"): None,
    },
    urls.lot_id: {"https://x.example/a-b/L21-453-1-vin.jsp": "L21-453"},
    urls.with_http: {"//img.example/a.png": "http://img.example/a.png"},
    shops.color_from_caption: {"75 cl Blanc": "Blanc", "Rouge": "Rouge"},
    shops.vintage_from_name: {'Château Y 2015"': "2015"},
    json_text.is_object: {
        ' {"a": [1]}\n': True,
        '{"a": 1': False,
        '{"a": 1}{}': False,
        "[{}]": False,
        None: False,
    },
}


@pytest.mark.parametrize("rule", EXAMPLES, ids=lambda rule: rule.__name__)
def test_rule_matches_examples(rule, apply):
    assert dict(zip(EXAMPLES[rule], apply(rule, EXAMPLES[rule]))) == EXAMPLES[rule]


# A small vocabulary mapping grape names to their variants.
GRAPES = {
    "Cabernet Franc": None,
    "Cabernet Sauvignon": None,
    "Chenin Blanc": None,
    "Gewurztraminer": None,
    "Macabeu": "Macabeo",
    "Malbec": "Cot,Auxerrois",
    "Merlot": None,
    "Mondeuse Noire": "Mondeuse",
    "Muscat Blanc à Petits Grains": "Muscat",
    "Petit Verdot": None,
    "Poulsard": "Ploussard",
    "Prensal": None,
    "Trebbiano": "Ugni blanc",
}

# Raw shop spellings mapped to their best match and score. No minimum similarity threshold is applied.
EXPECTED_BEST_MATCHES = {
    "cab fr": ("cabernet franc", 60),
    "Chenin Blan": ("chenin blanc", 96),
    "De Cabernet Franc": ("cabernet franc", 90),
    "De Cabernet Sauvignon": ("cabernet sauvignon", 92),
    "De Merlot": ("merlot", 80),
    "De Petit Verdot": ("petit verdot", 89),
    "Gewurztra": ("gewurztraminer", 78),
    "Macabeo": ("macabeu", 100),
    "Malbec.": ("malbec", 100),
    "Merlot (Pas De Petit Verdot Dans Ce Millésime)": (
        "muscat blanc a petits grains",
        43,
    ),
    "Mondeuse": ("mondeuse noire", 100),
    "Muscat blanc à petits grains": ("muscat blanc a petits grains", 100),
    "Poulsar": ("poulsard", 93),
    "Uugni": ("trebbiano", 53),
    "Pressac": ("prensal", 71),
    "Cabernet Sauvignon,": ("cabernet sauvignon", 97),
    "Gewürztraminer": ("gewurztraminer", 100),
    "???": (None, 0),
}


def test_spellings_match_closest_verified_grape(spark):
    entries = [
        (grape_id, *entry, True) for grape_id, entry in enumerate(GRAPES.items())
    ] + [(99, "Pressac", None, False)]
    matcher = build_grape_matcher(
        spark.createDataFrame(
            entries, "id long, name string, variants string, verified boolean"
        )
    )
    spellings_df = spark.createDataFrame(
        zip(EXPECTED_BEST_MATCHES), "text string"
    ).selectExpr("text", f"{T.fold('text')} AS folded")
    assert {
        row.text: (row.grape, row.score)
        for row in with_best_grape(spellings_df, matcher).collect()
    } == EXPECTED_BEST_MATCHES


def generate_fuzz_strings(*fragments, count=3000):
    """Generate reproducible random test strings from the given fragments."""
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(count)]


BLEND_FUZZ_INPUTS = generate_fuzz_strings(
    *"5 12 % % % , . - ( ) ? à ù net Cot é assemblage".split(),
    " ",
    " ",
    " et ",
    "\xa0",
    "\t",
)


def test_fuzzed_boutique_blends_match_reference(apply):
    tables = basics.InMemoryTables(None)
    tables.crawled_bottles = [
        {"id": n, "website": "boutique", "grape": text}
        for n, text in enumerate(BLEND_FUZZ_INPUTS)
    ]
    expected_by_id = basics.group_by(grapes.blend_parse_boutique(tables), "id")
    for row_id, components in enumerate(
        apply(blends.boutique_components, BLEND_FUZZ_INPUTS)
    ):
        expected = [
            basics.only(row, ["share", "grape_name", "parse_error"])
            for row in expected_by_id[row_id]
        ]
        assert (components or []) == expected, BLEND_FUZZ_INPUTS[row_id]


def test_fuzzed_auction_blends_match_reference(apply):
    parsed = apply(
        lambda grape: blends.parse_auction_components(
            blends.clean_auction_blend(grape)
        ),
        BLEND_FUZZ_INPUTS,
    )
    for text, components in zip(BLEND_FUZZ_INPUTS, parsed):
        cleaned = text.strip().translate(str.maketrans("ù", "%", "\xa0\t"))
        reference_components = grapes.parse_auction_blend(cleaned) if cleaned else []
        expected = [
            (share, basics.title(name.strip())) for share, name in reference_components
        ]
        assert [
            (component["share"], component["grape_name"])
            for component in components or []
        ] == expected, text


def test_fold_matches_unicode_decomposition_and_is_idempotent(apply):
    texts = generate_fuzz_strings(
        *map(chr, range(0xC0, 0x180)), *"_-. aZ\N{COMBINING ACUTE ACCENT}" * 20
    )
    folded = apply(T.fold, texts)
    assert folded == list(map(basics.fold, texts))
    assert apply(T.fold, folded) == folded


def test_title_case_matches_str_title(apply):
    texts = generate_fuzz_strings(*"aBéÉœßz '-.1(\N{COMBINING ACUTE ACCENT}")
    assert apply(T.title_case, texts) == [text.title() for text in texts]


def test_unit_prices_use_shortest_round_trip_format(apply):
    rng = random.Random(2)
    lots = [
        (
            rng.randrange(10 ** rng.randint(1, 12)),
            rng.choice([1, 3, 6, 7, 12, 24, 9999]),
        )
        for _ in range(20_000)
    ]
    formatted = apply(
        lambda *lot: numbers.format_double(numbers.unit_price(*lot)),
        [tuple(map(str, lot)) for lot in lots],
    )
    assert formatted == [
        f"{Decimal(repr(price / quantity)):f}" for price, quantity in lots
    ]


def test_json_members_extracts_key_value_pairs(spark):
    large_doc = {"text": 'a"b,' * 20_000, "list": list(range(3000))}
    examples = {
        json.dumps(large_doc): [
            ("text", large_doc["text"]),
            ("list", str(large_doc["list"]).replace(" ", "")),
        ],
        '{"a": 1, "n": null, "a": 1.50, "o": {"k" : [1E3, "a b"]}}': [
            ("a", "1.50"),
            ("n", None),
            ("o", '{"k":[1E3,"a b"]}'),
        ],
        '{"half": "\\ud83c"}': [("half", "?")],
        " { } ": [],
        '{"a": NaN}': None,
        "{'a': 1}": None,
    }
    rows = (
        spark.createDataFrame(zip(examples), "text string")
        .select("text", json_members("text"))
        .collect()
    )
    assert {
        text: members and list(map(tuple, members)) for text, members in rows
    } == examples


def test_literal_escapes_quotes_backslashes_and_variables(spark):
    text = "it's \\n \\' ${spark.master} 100%_\n"
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text
