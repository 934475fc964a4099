"""The cleaning rules for your own tables: as functions of columns, and under the same names in SQL.

    bottles.select(rules.auction_country("origin"), rules.price_eur(F.col("tag")))

    rules.register(spark)
    spark.sql("SELECT auction_country(origin), price_eur(tag) FROM bottles")

They are SQL functions, which Spark expands into built-in expressions, so no Python worker runs and they work on streams
too. A rule named after a shop gives exactly the value that this shop's cleaner stores. No input causes an error.
"""

import inspect
from collections.abc import Callable
from functools import wraps
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cuverie.functions import blends, numbers
from cuverie.functions import text as T
from cuverie.functions.sql import literal
from cuverie.operators.matching import Matcher
from cuverie.plans.blends import RESOLVED_BLEND
from cuverie.plans.cleaning import NULL_TEXTS, build_field_rules

# Functions of columns call the SQL functions under this prefix, so that they take no name from the caller.
_DEFAULT_PREFIX = "cuverie_"


class Rule(NamedTuple):
    """``body`` gives the rule's expression from those of its parameters, which are all texts."""

    returns: str
    body: Callable[..., str]

    def definition(self, name: str) -> str:
        parameters = list(inspect.signature(self.body).parameters)
        declared = ", ".join(f"{parameter} string" for parameter in parameters)
        about = inspect.getdoc(self.body)
        return (
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({declared}) RETURNS {self.returns} "
            f"COMMENT {literal(about)} RETURN {self.body(*parameters)}"
        )


RULES: dict[str, Rule] = {}
_REGISTERED_BY_SESSION: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()


def register(spark: SparkSession, *names: str, prefix: str = "") -> None:
    """Make the named rules, by default all, callable from this session's SQL, each as ``prefix`` and its name."""
    known = _REGISTERED_BY_SESSION.setdefault(spark, set())
    for name in names or RULES:
        if prefix + name not in known:
            spark.sql(RULES[name].definition(prefix + name))
            known.add(prefix + name)


def register_grape_rules(
    spark: SparkSession, matcher: Matcher, prefix: str = ""
) -> None:
    """Add the rules that need a vocabulary, ``closest_grape(name)`` and ``auction_grapes(grape)``.

    These two score in Python workers. For columns, call them with ``pyspark.sql.functions.call_function``.
    """
    choose = f"{_DEFAULT_PREFIX}{prefix}grape_choices"
    spark.udf.register(choose, matcher.function())

    def closest_grape(name: str) -> str:
        """The verified grape that is closest to a name; null if they share no letter."""
        return f"get({choose}(array({T.fold(name)}))[0], 0).target"

    def auction_grapes(grape: str) -> str:
        """An auction blend in canonical grape names, like 70_merlot/30_syrah."""
        parts = _auction_components(grape)
        choices = f"{choose}(coalesce(transform({parts}, part -> {T.fold('part.grape_name')}), array()))"
        resolved = f"zip_with(array({parts}), array({choices}), (components, choices) -> {RESOLVED_BLEND})[0]"
        return _stored("auction", resolved)

    for body in (closest_grape, auction_grapes):
        spark.sql(Rule("string", body).definition(prefix + body.__name__))


def _register_rule(
    returns: str = "string",
) -> Callable[[Callable[..., str]], Callable[..., Column]]:
    """List a function of SQL expressions among the ``RULES``, and make it one of columns or their names."""

    def listed(body: Callable[..., str]) -> Callable[..., Column]:
        RULES[body.__name__] = Rule(returns, body)

        @wraps(body)
        def of_columns(*columns: Column | str, **by_name: Column | str) -> Column:
            register(SparkSession.active(), body.__name__, prefix=_DEFAULT_PREFIX)
            return F.call_function(
                _DEFAULT_PREFIX + body.__name__,
                *inspect.signature(body).bind(*columns, **by_name).args,
            )

        return of_columns

    return listed


def _bind_variable(name: str, value: str, expression: str) -> str:
    """The expression with ``name`` bound to a value, which is then worked out only once."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def _stored(shop: str, value: str) -> str:
    return _bind_variable(
        "cleaned", value, T.quotes_to_spaces(T.null_tokens("cleaned", NULL_TEXTS[shop]))
    )


def _cleaned_field_expr(shop: str, field: str, **raw: str) -> str:
    """What the shop's cleaner stores in a field, given the raw fields that its rule reads."""
    return _stored(
        shop,
        build_field_rules(
            lambda name: T.null_tokens(raw.get(name, name), NULL_TEXTS[shop])
        )[shop][field],
    )


def _auction_components(grape: str) -> str:
    return _bind_variable(
        "blend",
        blends.clean_auction_blend(grape),
        blends.parse_auction_components("blend"),
    )


@_register_rule()
def auction_name(name, ranking, vintage, bottle_size):
    """A lot's name without its ranking, vintage, size and note on the case."""
    return _cleaned_field_expr(
        "auction",
        "name",
        name=name,
        ranking=ranking,
        vintage=vintage,
        bottle_size=bottle_size,
    )


@_register_rule()
def boutique_name(name, ranking, vintage):
    """A name cut before its ranking and vintage."""
    return _cleaned_field_expr(
        "boutique", "name", name=name, ranking=ranking, vintage=vintage
    )


@_register_rule()
def clean_vintage(vintage):
    """The vintage if it is all digits, as the auction and boutique cleaners store it."""
    return _cleaned_field_expr("auction", "vintage", vintage=vintage)


@_register_rule()
def auction_country(region):
    """The country in a text like Japon - Honshu, and France for a region alone."""
    return _cleaned_field_expr("auction", "country", region=region)


@_register_rule()
def auction_region(region):
    """The region without the country before it."""
    return _cleaned_field_expr("auction", "region", region=region)


@_register_rule()
def auction_size(bottle_size):
    """0.75L as the text 0.75."""
    return _cleaned_field_expr("auction", "bottle_size", bottle_size=bottle_size)


@_register_rule()
def boutique_size(bottle_size):
    """75 cl as the text 0.75."""
    return _cleaned_field_expr("boutique", "bottle_size", bottle_size=bottle_size)


@_register_rule()
def merchant_price(price):
    """A price with a decimal dot."""
    return _cleaned_field_expr("merchant", "price", price=price)


@_register_rule()
def boutique_alcohol(alcool):
    """13,5% as the text 13.5."""
    return _cleaned_field_expr("boutique", "alcool", alcool=alcool)


@_register_rule()
def boutique_farming(viticulture):
    """The farming method in title case; null for a dash."""
    return _cleaned_field_expr("boutique", "viticulture", viticulture=viticulture)


@_register_rule()
def boutique_blend(grape):
    """A blend with separators written like 35_Savagnin/65_Chardonnay; null if a piece is unreadable."""
    return _bind_variable(
        "components",
        blends.boutique_components(grape),
        _cleaned_field_expr("boutique", "grape"),
    )


@_register_rule()
def parse_blend(grape):
    """A blend split at its percent signs, with its names not yet resolved: 70_Merlott/30_Syrah."""
    written = blends.format_blend("components.share", "components.grape_name")
    return _bind_variable("components", _auction_components(grape), written)


@_register_rule("double")
def price_eur(price):
    """A price such as 26,80 € as a number, if it is above 0."""
    return numbers.price_eur(price)


@_register_rule("double")
def litres(bottle_size):
    """A size such as 0.75L, 75 cl or 75 as a number of litres, if it is above 0."""
    return numbers.litres(bottle_size)


@_register_rule("double")
def alcohol_percent(alcool):
    """A strength such as 14° or 12,5 % vol. as a number."""
    return numbers.alcohol_percent(alcool)


@_register_rule()
def title_case(text):
    """Each run of letters capitalised, also after a hyphen or an apostrophe."""
    return T.title_case(text)


@_register_rule()
def fold_name(text):
    """The form in which names are compared: lower case, without accents or dots, hyphens as spaces, trimmed."""
    return T.fold(text)


@_register_rule()
def null_if_missing(text):
    """The trimmed text, or null if it only says that the value is missing."""
    return T.present(text)
