"""Brute-force reference implementations of the blend, grape spelling and vocabulary jobs."""

import re
from collections import Counter
from decimal import Decimal
from functools import cache
from itertools import combinations

from tests.brute_force.basics import (
    families,
    fold,
    group_by,
    only,
    plain,
    present,
    score,
    title,
    unquoted,
    values,
)
from tests.brute_force.pages import collect_grape_list

NUMBER_PATTERN = re.compile("[0-9]+(?:[.,][0-9]+)?")


def iter_shop_blends(source, shop):
    for row in source.crawled_bottles:
        if row["website"] == shop and present(row["grape"]):
            yield row["id"], re.sub("[\xa0\t]", "", present(row["grape"]))


def blend_split_boutique(tables):
    def split_piece(piece, separators):
        if piece.count("%") < 2 or not separators:
            return [piece]
        return [
            token
            for part in re.split(separators[0], piece)
            for token in split_piece(part, separators[1:])
        ]

    fallback_seps = ["(?<![0-9]),", "(?<!net)-(?![0-9])", " et ", "[?]"]
    for bottle_id, text in iter_shop_blends(tables, "boutique"):
        pieces = [
            piece
            for part in re.split("(?<![0-9]),(?![0-9])", text)
            for piece in split_piece(part, fallback_seps)
        ]
        for position, piece in enumerate(pieces, 1):
            yield {
                "id": bottle_id,
                "position": position,
                "piece": piece,
                "unsplit": piece.count("%") > 1,
            }


def parse_blend_component(piece):
    if "%" not in piece:
        return None, title(piece), False
    share_pattern = r"(?P<share>[0-9]+(\.[0-9]+)?)"
    patterns = (
        rf"{share_pattern} *% *(?P<name>.+)",
        rf"(?P<name>.+?) *\({share_pattern} *% *\).*",
        r"(?P<low>[0-9]+) *[à-] *(?P<high>[0-9]+) *% *(?P<name>.+)",
        rf"(?P<name>.*?) *{share_pattern} *%",
    )
    for pattern in patterns if piece.count("%") == 1 else ():
        if match := re.fullmatch(pattern, piece, re.DOTALL):
            share = match.groupdict().get("share") or str(
                Decimal(int(match["low"]) + int(match["high"])) / 2
            )
            return share, title(match["name"]).replace("-", " ").strip(), False
    return None, None, True


@cache
def blend_parse_boutique(tables):
    return [
        only(row, ["id", "position"])
        | dict(
            zip(
                ["share", "grape_name", "parse_error"],
                parse_blend_component(row["piece"].replace(",", ".").strip()),
            )
        )
        for row in blend_split_boutique(tables)
    ]


def parse_auction_blend(text):
    open_idx = text.find("(")
    close_idx = text.rfind(")")
    if 0 <= open_idx < close_idx and "%" not in text[open_idx:close_idx]:
        text = text[:open_idx] + text[close_idx + 1 :]
    first, *rest = text.partition("assemblage")[0].split("%")
    if not rest:
        return [(None, first)]
    if NUMBER_PATTERN.fullmatch(first.strip()):
        numbers = [NUMBER_PATTERN.search(piece) for piece in [first, *rest]] + [None]
        pairs = list(
            zip(
                numbers[: numbers.index(None)],
                (NUMBER_PATTERN.sub("", piece, count=1) for piece in rest),
            )
        )
    else:
        raw_pairs = [
            (NUMBER_PATTERN.search(piece), NUMBER_PATTERN.sub("", piece, count=1))
            for piece in [first, *rest]
        ]
        pairs = [
            (number, name.translate(str.maketrans("()", "  ", ",")))
            for number, name in raw_pairs
            if number
        ]
    return [
        (number[0].replace(",", "."), name.translate(str.maketrans("-", " ", ".")))
        for number, name in pairs
    ]


@cache
def blend_parse_auction(tables):
    return [
        {
            "id": bottle_id,
            "position": position,
            "share": share,
            "grape_name": title(name.strip()),
        }
        for bottle_id, text in iter_shop_blends(tables, "auction")
        for position, (share, name) in enumerate(
            parse_auction_blend(text.replace("ù", "%")), 1
        )
    ]


def blend_from_links(tables):
    for row in tables.crawled_bottles:
        links = re.finditer(
            r"https?://[^\s,]*?/cepage_([A-Za-z_-]+)\.jsp", row["grape"] or ""
        )
        for position, link in enumerate(links, 1):
            share_match = re.search(
                rf"({NUMBER_PATTERN.pattern}) *% *\Z", row["grape"][: link.start()]
            )
            yield {
                "id": row["id"],
                "position": position,
                "grape_name": re.sub("[_-]", " ", link[1].lower()),
                "share": share_match and float(share_match[1].replace(",", ".")),
            }


def iter_parsed_blends(source):
    for shop, parser in (
        ("auction", blend_parse_auction),
        ("boutique", blend_parse_boutique),
    ):
        for bottle_id, parts in group_by(parser(source), "id").items():
            yield bottle_id, shop, parts


def blend_total_check(tables):
    for bottle_id, shop, parts in iter_parsed_blends(tables):
        shares = [Decimal(share) for share in values(parts, "share")]
        verdicts = {
            "unreadable": any(part.get("parse_error") for part in parts),
            "no_shares": not shares,
            "over": sum(shares) > 100,
            "partial": len(shares) < len(parts),
            "under": sum(shares) < 100,
            "ok": True,
        }
        yield {
            "id": bottle_id,
            "website": shop,
            "components": len(parts),
            "with_share": len(shares),
            "total": float(sum(shares)) if shares else None,
            "verdict": next(
                verdict for verdict, applies in verdicts.items() if applies
            ),
        }


@cache
def candidates_of(source, all_verified=False):
    entries = sorted(
        (row for row in source.business_grape if all_verified or row["verified"]),
        key=lambda r: r["id"],
    )
    return [
        {
            "grape": grape,
            "candidate": candidate,
            "is_variant": candidate != grape,
            "entry_id": row["id"],
        }
        for grape, row in {fold(row["name"] or ""): row for row in entries}.items()
        for candidate in {grape, *map(fold, (row["variants"] or "").split(","))}
        if grape and candidate
    ]


def grape_candidates(tables):
    return candidates_of(tables)


@cache
def ranking(source, folded, all_verified=False):
    scores = {
        grape: max(score(folded, row["candidate"]) for row in rows)
        for grape, rows in group_by(
            candidates_of(source, all_verified), "grape"
        ).items()
    }
    return sorted(
        ((grape, value) for grape, value in scores.items() if value),
        key=lambda pair: (-pair[1], pair[0]),
    )


def resolve_grape(source, text, all_verified=False):
    return (ranking(source, fold(text), all_verified) or [(None, 0)])[0]


def extract_spellings(row):
    return list(
        filter(None, map(present, re.split("[0-9,;/%()?]", row["grape"] or "")))
    )


def grape_spelling_list(tables):
    counts = Counter(
        spelling
        for row in tables.crawled_bottles
        for spelling in extract_spellings(row)
    )
    folded_counts = Counter(map(fold, counts))
    for sort_no, spelling in enumerate(sorted(counts), 1):
        normalized = {
            "titled": title(spelling),
            "folded": fold(spelling),
            "same_fold": folded_counts[fold(spelling)],
        }
        yield {
            "spelling": spelling,
            "uses": counts[spelling],
            "sort_no": sort_no,
        } | normalized


def count_uses_by_folded_spelling(source):
    return {
        folded: sum(values(rows, "uses"))
        for folded, rows in group_by(grape_spelling_list(source), "folded").items()
    }


def resolve_grape_spellings(tables):
    for row in grape_spelling_list(tables):
        yield only(row, ["spelling", "folded", "uses"]) | dict(
            zip(["grape", "score"], resolve_grape(tables, row["spelling"]))
        )


def grape_spelling_notes(tables):
    entries = {row["id"]: row for row in tables.business_grape}
    names = {
        row["grape"]: entries[row["entry_id"]]["name"].strip()
        for row in candidates_of(tables)
    }
    for row in resolve_grape_spellings(tables):
        spelling, name = row["spelling"], names.get(row["grape"])
        normalizers = {
            "exact": str,
            "case": str.lower,
            "accents": plain,
            "punctuation": fold,
        }
        notes = [
            note
            for note, normalize in normalizers.items()
            if name and normalize(spelling) == normalize(name)
        ]
        notes += ["synonym"] * (row["score"] == 100)
        notes += ["abbreviation"] * bool(
            name and row["grape"].startswith(row["folded"])
        )
        notes += ["typo" if row["score"] >= 80 else "unknown"]
        yield only(row, ["spelling", "uses", "grape", "score"]) | {"note": notes[0]}


def grape_match_review(tables):
    for folded, uses in count_uses_by_folded_spelling(tables).items():
        top_matches = ranking(tables, folded, False)[:3]
        if top_matches and (
            top_matches[0][1] < 90
            or len(top_matches) > 1
            and top_matches[0][1] - top_matches[1][1] < 5
        ):
            for rank, (grape, similarity) in enumerate(top_matches, 1):
                yield {
                    "folded": folded,
                    "choice": rank,
                    "grape": grape,
                    "score": similarity,
                    "uses": uses,
                }


def vocabulary_change_impact(tables):
    bottle_counts = Counter(
        spelling
        for row in tables.crawled_bottles
        for spelling in set(extract_spellings(row))
    )
    for spelling, count in bottle_counts.items():
        old_match = resolve_grape(tables, spelling)
        new_match = resolve_grape(tables, spelling, True)
        if old_match[0] != new_match[0]:
            match_fields = dict(
                zip(
                    ["old_grape", "old_score", "new_grape", "new_score"],
                    old_match + new_match,
                )
            )
            yield {"spelling": spelling, "bottles": count} | match_fields


def find_similar_pairs(texts, threshold):
    candidates = (
        (a, b)
        for a, b in combinations(sorted(texts), 2)
        if 2 * min(len(a), len(b)) > max(len(a), len(b))
    )
    return [(a, b) for a, b in candidates if score(a, b) >= threshold]


def grape_spelling_clusters(tables):
    uses = {
        folded: count
        for folded, count in count_uses_by_folded_spelling(tables).items()
        if folded
    }
    for cluster in families(uses, find_similar_pairs(uses, 90)):
        leader = min(cluster, key=lambda folded: (-uses[folded], folded))
        yield from (
            {
                "folded": text,
                "uses": uses[text],
                "leader": leader,
                "members": len(cluster),
            }
            for text in cluster
        )


def format_blend(parts, names):
    return "/".join(
        name if part["share"] is None else f"{part['share']}_{name}"
        for part, name in zip(parts, names)
    )


def blend_resolve_auction(tables):
    for bottle_id, parts in group_by(blend_parse_auction(tables), "id").items():
        matches = [resolve_grape(tables, part["grape_name"]) for part in parts]
        blend = format_blend(
            parts,
            [grape or part["grape_name"] for part, (grape, _) in zip(parts, matches)],
        )
        yield {
            "id": bottle_id,
            "blend": blend,
            "components": len(parts),
            "lowest_score": min(s for _, s in matches),
        }


def bottle_grape_shares(tables):
    for bottle_id, shop, parts in iter_parsed_blends(tables):
        if any(part.get("parse_error") for part in parts):
            continue
        matched = [
            part
            | dict(zip(["grape", "score"], resolve_grape(tables, part["grape_name"])))
            for part in parts
        ]
        for grape, rows in group_by(matched, "grape").items():
            share = (
                float(sum(map(Decimal, values(rows, "share"))))
                if values(rows, "share")
                else None
            )
            if grape:
                yield {
                    "id": bottle_id,
                    "grape": grape,
                    "website": shop,
                    "share": share,
                    "score": min(values(rows, "score")),
                }


def grape_synonym_groups(tables):
    candidates = candidates_of(tables)
    bottle_shares = list(bottle_grape_shares(tables))
    edges = [
        (a["grape"], b["grape"])
        for a, b in combinations(candidates, 2)
        if a["candidate"] == b["candidate"]
    ]
    for cluster in families(values(candidates, "grape"), edges):
        bottle_count = len(
            {row["id"] for row in bottle_shares if row["grape"] in cluster}
        )
        for grape in cluster:
            yield {
                "grape": grape,
                "group_name": min(cluster),
                "members": len(cluster),
                "bottles": bottle_count,
            }


def merge_grape_vocabulary(tables):
    def collect_variants(rows, grape):
        return {
            fold(piece)
            for row in rows
            for piece in unquoted(row["variants"] or "").split(",")
        } - {"", grape}

    entries = [
        row | {"grape": fold(unquoted(row["name"] or ""))}
        for row in [*tables.business_grape, *collect_grape_list(tables)]
    ]
    for grape, rows in group_by(entries, "grape").items():
        curated = [row for row in rows if "id" in row]
        has_new_variants = collect_variants(rows, grape) != collect_variants(
            curated, grape
        )
        if grape:
            yield {
                "grape": grape,
                "entry_id": max(values(curated, "id"), default=None),
                "verified": any(values(curated, "verified")),
                "variants": sorted(collect_variants(rows, grape)),
                "outcome": (
                    "added"
                    if not curated
                    else "extended" if has_new_variants else "kept"
                ),
            }


def blend_resolve_links(tables):
    shop_by_bottle = {row["id"]: row["website"] for row in tables.crawled_bottles}
    for link in blend_from_links(tables):
        grape, similarity = resolve_grape(tables, link["grape_name"])
        yield link | {
            "website": shop_by_bottle[link["id"]],
            "grape": grape,
            "score": similarity,
        }
