"""A similarity self-join that finds all text pairs meeting a threshold without comparing every pair.

Two similar texts differ by at most d insertions or deletions. If the alphabet is split into more than d classes, those
edits affect at most d of them, so the texts are equal once the right d classes are removed. Each text therefore gets
one signature (blocking key) per combination of d removed classes, and only texts that share a signature are scored.
There are no false negatives. Unlike positional signatures, these depend on the whole text, so a prefix shared by a
third of all names (``chateau``) does not create a skewed block.

This is designed for names. Sentence-length texts may differ by more characters than there are classes. They are still
matched exactly, but are paired with all texts of similar length, and a bigram count filter prunes most pairs in bulk.
"""

import math
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from cuverie.functions.similarity import find_similar_pairs, max_edit_rate
from cuverie.functions.sql import to_columns, literal, named
from cuverie.operators.groups import lookup_join, without_broadcast
from cuverie.schemas import INT, TEXT, record
from cuverie.workspace import materialize, get_parallelism

TEXTS_PER_TILE = 2000

# Characters ordered by frequency in French names. Assigning them round-robin gives roughly balanced classes.
_CHARS_BY_FREQUENCY = "ea rionlsutdcmvgbphfqxzyjkw"
_MAX_CLASSES = 12
_MAX_SIGNATURES = 70

_PAIRS_TYPE = ArrayType(record(a=TEXT, b=TEXT, score=INT))


def _signature_scheme(edits: int) -> str:
    """Build a SQL struct with the class count for this edit distance and a bitmask per set of classes to remove."""
    class_counts = range(edits, min(_MAX_CLASSES, 3 * edits + 1) + 1)
    num_classes = max(n for n in class_counts if math.comb(n, edits) <= _MAX_SIGNATURES)
    masks = (
        sum(1 << class_id for class_id in removed)
        for removed in combinations(range(num_classes), edits)
    )
    return f"named_struct('classes', {num_classes}, 'masks', array({', '.join(map(str, masks))}))"


def _generate_blocking_keys(texts: DataFrame, threshold: int) -> DataFrame:
    """Return (block, text, hosts) rows. A pair is blocked using its longer text's scheme, flagged by ``hosts``."""
    edit_rate = max_edit_rate(threshold)
    max_match_length = f"length(text) * {200 + edit_rate}L div {200 - edit_rate}"
    own_edits, max_edits = (
        f"int(({length}) * {edit_rate}L div 100)"
        for length in ("length(text)", max_match_length)
    )
    char_rank = f"coalesce(nullif(instr({literal(_CHARS_BY_FREQUENCY)}, letter), 0), ascii(letter))"
    schemes = (
        "array(" + ", ".join(map(_signature_scheme, range(_MAX_CLASSES + 1))) + ")"
    )
    # Hash each class's characters once, in text order. A signature then combines the hashes of the remaining classes.
    class_hashes = "transform(sequence(0, scheme.classes - 1), c -> xxhash64(filter(ranks, r -> r % scheme.classes = c)))"
    signature = "xxhash64(edits, mask, filter(hashes, (h, c) -> getbit(mask, c) = 0))"
    return (
        texts.selectExpr(
            "text", f"transform(split(text, ''), letter -> {char_rank}) AS ranks"
        )
        .selectExpr("*", f"explode(sequence({own_edits}, {max_edits})) AS edits")
        .withColumns(
            to_columns(
                scheme=f"{schemes}[least(edits, {_MAX_CLASSES})]",
                hosts=f"edits = {own_edits}",
            )
        )
        .withColumns(to_columns(hashes=class_hashes))
        .selectExpr(
            f"explode(transform(scheme.masks, mask -> {signature})) AS block",
            "text",
            "hosts",
        )
    )


def _build_candidate_tiles(keyed_texts: DataFrame, texts_per_tile: int) -> DataFrame:
    """Return the distinct (hosts, guests) text arrays to compare. Large blocks are split into tiles on both sides."""
    block_aggs = named(
        members="count(*)",
        host_tiles=f"ceil(count_if(hosts) / {texts_per_tile})",
        guest_tiles=f"ceil(count(*) / {texts_per_tile})",
    )
    candidate_blocks = (
        keyed_texts.groupBy("block")
        .agg(*block_aggs)
        .where("members > 1 AND host_tiles > 0")
    )
    tile_id_cols = to_columns(
        own_host_tile="if(hosts, pmod(xxhash64(text), host_tiles), NULL)",
        own_guest_tile="pmod(xxhash64(text), guest_tiles)",
    )
    right_tile_pairs = "transform(sequence(0, host_tiles - 1), tile -> struct(tile AS host_tile, own_guest_tile AS guest_tile))"
    left_tile_pairs = "transform(sequence(0, guest_tiles - 1), tile -> struct(own_host_tile AS host_tile, tile AS guest_tile))"
    tile_aggs = named(
        hosts="sort_array(collect_list(if(host_tile = own_host_tile, text, NULL)))",
        guests="sort_array(collect_list(if(guest_tile = own_guest_tile, text, NULL)))",
    )
    return (
        lookup_join(
            keyed_texts, without_broadcast(candidate_blocks), ["block"], "inner"
        )
        .withColumns(tile_id_cols)
        .selectExpr(
            "*",
            f"inline(array_union({right_tile_pairs}, if(hosts, {left_tile_pairs}, array())))",
        )
        .groupBy("block", "host_tile", "guest_tile")
        .agg(*tile_aggs)
        .select("hosts", "guests")
        .distinct()
    )


def similar_pairs(
    texts: DataFrame, threshold: int, texts_per_tile: int = TEXTS_PER_TILE
) -> DataFrame:
    """Return (a, b, score), with a < b, for pairs of distinct non-empty ``text`` values scoring at least ``threshold``.

    A task holds at most about twice ``texts_per_tile`` texts from a block, and only pairs that meet the threshold are
    emitted as rows.
    """
    if not 1 <= threshold <= 100:
        raise ValueError(f"the threshold must be from 1 to 100, not {threshold}")
    arrow_type = to_arrow_type(_PAIRS_TYPE)

    @F.arrow_udf(_PAIRS_TYPE)
    def score_tiles(left_tiles: pa.Array, right_tiles: pa.Array) -> pa.Array:
        pairs = [
            find_similar_pairs(left.as_py(), right.as_py(), threshold)
            for left, right in zip(left_tiles, right_tiles)
        ]
        return pa.array(pairs, arrow_type)

    # Signature generation and scoring cost far more than their input size suggests, so spread both over all cores.
    num_partitions = get_parallelism(texts.sparkSession)
    candidate_tiles = _build_candidate_tiles(
        materialize(
            _generate_blocking_keys(texts.repartition(num_partitions), threshold)
        ),
        texts_per_tile,
    )
    return (
        candidate_tiles.repartition(num_partitions)
        .select(F.inline(score_tiles("hosts", "guests")))
        .distinct()
    )
