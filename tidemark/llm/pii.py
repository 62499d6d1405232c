"""Find personal data in texts with built-in functions only.

Regular expressions propose spans.  Checksums confirm those that have one: Luhn
for cards, mod 97 for bank accounts.  Kinds that are easily mistaken, such as a
phone number without a country code, need context words close by.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Kind(NamedTuple):
    name: str
    pattern: str
    hint: str  # what a text with a span of this kind holds; spares the others the search
    score: float  # before context words are looked for


# Each pattern finds what the plain one in its comment finds, in time proportional to the text: runs are
# taken whole, starts inside a run that failed are skipped, and groups are written as single characters
# with a look behind, which Java repeats without recursion however long the run.
BASE_KINDS = (
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@(?=[A-Za-z0-9-]++\.[A-Za-z0-9-])"
                  r"(?:[A-Za-z0-9.-](?<=[A-Za-z0-9-]|[A-Za-z0-9-]\.(?=[A-Za-z0-9-])))++", "@", 1.0),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", 1.0),
    # [0-9]([ -]?[0-9])+
    Kind("card", r"[0-9](?:[0-9 -](?<=[0-9]|[0-9][ -](?=[0-9])))++", "", 1.0),
    # \+[0-9][ ().0-9-]+[0-9]
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", 1.0),
)
FURTHER_KINDS = (
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", "", 1.0),
    Kind("local_phone", r"(?<![+0-9().-])\(?0[0-9]{1,4}\)?[ /-][0-9]{3,4}(?:[ -]?[0-9]{2,4}){1,2}\b", "", 0.3),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", 0.4),
)

#: Words that raise the score of a span by CONTEXT_SCORE when they stand within CONTEXT_CHARS before it.
CONTEXT_WORDS = {
    "local_phone": r"\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b",
    "national_id": r"\b(?:ssn|social security|national id|insurance number)\b",
}
CONTEXT_SCORE = 0.4
CONTEXT_CHARS = 40
LEAST_SCORE = 0.5


def _luhn(digits: str) -> str:
    """Every second digit from the right counts twice, less nine if over nine."""
    return (f"aggregate(transform(split(reverse({digits}), ''), (d, i) -> CASE WHEN i % 2 = 0 THEN int(d) "
            "WHEN d >= '5' THEN 2 * int(d) - 9 ELSE 2 * int(d) END), 0, (a, d) -> a + d) % 10 = 0")


def _mod_97(plain: str) -> str:
    """The first four characters move to the end, letters count 10 to 35, and the number leaves 1 when divided by 97."""
    return (f"aggregate(split(concat(substr({plain}, 5), left({plain}, 4)), ''), 0, (a, c) -> CASE WHEN c <= '9' "
            "THEN (a * 10 + int(c)) % 97 ELSE (a * 100 + ascii(c) - 55) % 97 END) = 1")


_DIGITS = "regexp_replace(m.found, '[^0-9]', '')"
_PLAIN = "replace(m.found, ' ', '')"

#: What confirms a match ``m.found``, by kind.
CHECKS = {
    "ip": "forall(split(m.found, '[.]'), p -> length(trim(LEADING '0' FROM p)) <= 3 AND int(right(p, 3)) <= 255)",
    "card": f"length({_DIGITS}) BETWEEN 12 AND 19 AND {_luhn(_DIGITS)}",
    "phone": f"length({_DIGITS}) BETWEEN 9 AND 15",
    "iban": f"length({_PLAIN}) BETWEEN 15 AND 34 AND {_mod_97(_PLAIN)}",
}


#: Matches that are placed one after another; appending copies a list, so long lists are made of such blocks.
BLOCK = 256


def _let(name: str, value: str, body: str) -> str:
    """``body`` with a name for a value that is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _placed(kind: Kind) -> str:
    """Every match of one kind with its start and the text before it, from the matches and the gaps around them.

    A match starts where the gaps and matches before it end, counted in code points.
    """
    found, gap = f"m.{kind.name}_found", f"m.{kind.name}_gaps"
    in_block = f"""aggregate(slice(matches, b, {BLOCK}),
        named_struct('at', 0, 'spans', CAST(array() AS array<struct<found: string, start: int, before: string>>)),
        (a, m) -> named_struct('at', a.at + length({gap}) + coalesce(length({found}), 0), 'spans', array_append(a.spans,
            named_struct('found', {found}, 'start', a.at + length({gap}), 'before', right({gap}, {CONTEXT_CHARS})))))"""
    blocks = _let("matches", f"arrays_zip({kind.name}_found, {kind.name}_gaps)",
                  f"transform(sequence(1, size(matches), {BLOCK}), b -> {in_block})")
    starts = "aggregate(blocks, array(0), (a, b) -> array_append(a, element_at(a, -1) + b.at))"
    moved = ("flatten(transform(blocks, (b, i) -> transform(b.spans, m -> "
             "named_struct('found', m.found, 'start', m.start + starts[i], 'before', m.before))))")
    return _let("blocks", blocks, _let("starts", starts, moved))


def _confirmed(kind: Kind, rank: int) -> str:
    """Spans of one kind: the matches that pass its check and reach the least score."""
    placed = _placed(kind)
    score = f"double({kind.score})"
    if kind.name in CONTEXT_WORDS:
        score += f" + CASE WHEN lower(m.before) RLIKE r'{CONTEXT_WORDS[kind.name]}' THEN {CONTEXT_SCORE} ELSE 0 END"
    return f"""transform(
        filter({placed}, m -> m.found IS NOT NULL AND {CHECKS.get(kind.name, "true")} AND {score} >= {LEAST_SCORE}),
        m -> named_struct('start', m.start, 'rank', {rank}, 'end', m.start + length(m.found),
                          'kind', '{kind.name}', 'score', {score}))"""


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document.

    ``spans`` is an array of (start, rank, end, kind, score), in order of start
    and then of kind as listed above; places are code points and ``end`` is
    exclusive.  Spans of one kind never overlap.  A NULL text counts as empty
    and has no spans.  Repeated rows stay, and other columns are not read.
    """
    kinds = [*BASE_KINDS, *FURTHER_KINDS]
    text = F.coalesce("text", F.lit(""))
    matches = docs.select("doc_id", text.alias("text"))
    matches = matches.select("doc_id", *(column for kind in kinds for column in (
        F.when(F.contains("text", F.lit(kind.hint)), F.regexp_extract_all("text", F.lit(kind.pattern), 0))
        .alias(f"{kind.name}_found"),
        F.when(F.contains("text", F.lit(kind.hint)), F.split("text", kind.pattern, -1)).alias(f"{kind.name}_gaps"))))
    found = [F.when(F.size(f"{kind.name}_found") > 0, F.expr(_confirmed(kind, rank))).otherwise(F.array())
             for rank, kind in enumerate(kinds)]
    return matches.select("doc_id", F.sort_array(F.concat(*found)).alias("spans"))


def joined(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")
