"""Finding and masking personal data with SQL expressions only.

Regular expressions propose spans and validators confirm them: address parts
for IPs, Luhn for cards, digit counts for phone numbers, mod-97 for bank
accounts (IBAN).  Local phone numbers have no check digits; they count only
where the text around them speaks of a phone.  The wide card and phone patterns
join numbers that stand side by side into one match that fails its check, so
stricter patterns look for cards and phones inside such runs.  Positions are
in code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# Possessive quantifiers and the look-behinds keep matching linear: a run of
# characters is tried from its start only, or from where a match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "single_card": r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5})(?![0-9])",
    "single_phone": r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{4}(?![0-9])",
    "local_phone": r"(?<![0-9+().-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
BASE_KINDS = ("email", "ip", "card", "phone")
NAMES = {"single_card": "card", "single_phone": "phone", "local_phone": "phone"}
# What a text must hold for a pattern to match at all.
_NEEDS = {"email": "@", "phone": "+", "single_phone": "+"}
_PHONE_WORDS = r"\b(?:phone|telephone|tel|call|mobile|cell|fax|telefon|anrufen|handy|téléphone|appelez|teléfono|llame|móvil)\b"
_OTHER_WORDS = r"\b(?:order|invoice|ticket|item|part|bestellung|rechnung|commande|facture|pedido|factura)\b"
# Of the words before a number the last one decides, of those after it the first.
_PHONE_BEFORE = rf"(?is){_PHONE_WORDS}(?!.*{_OTHER_WORDS})"
_PHONE_AFTER = rf"(?is)^(?:(?!{_OTHER_WORDS}).)*?{_PHONE_WORDS}"
_CONTEXT = 40
_PROPOSED_SCORE, _CHECKED_SCORE, _CONTEXT_SCORE = 0.4, 0.9, 0.4
MIN_SCORE = 0.6
_SPAN = "struct<start:int,order:int,kind:string,end:int>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes Luhn's check."""
    doubled = F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, F.element_at(doubled, c.cast("int") + 1)).otherwise(c.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def _mod97(match: Column) -> Column:
    """Whether an account number's letters and digits leave 1 modulo 97."""
    code = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(code, 5, 99), F.substring(code, 1, 4))
    step = lambda rest, c: F.when(c.between("0", "9"), (rest * 10 + c.cast("int")) % 97).when(c == "", rest).otherwise((rest * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _near_phone_words(before: Column, after: Column) -> Column:
    other = F.regexp_like(before, F.lit(f"(?i){_OTHER_WORDS}"))
    return F.regexp_like(before, F.lit(_PHONE_BEFORE)) | (~other & F.regexp_like(after, F.lit(_PHONE_AFTER)))


def _confirmed(kind: str, match: Column, before: Column, after: Column) -> Column:
    """Whether a proposed span counts, from its validator and its context."""
    size = F.length(_digits(match))
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.regexp_like(match, F.lit(rf"^(?:0*+(?:(?<=0)|25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){{4}}$"))
    if kind in ("card", "single_card"):
        return size.between(14, 19) & _luhn(_digits(match))
    if kind in ("phone", "single_phone"):
        return size.between(10, 15)
    if kind == "iban":
        return F.when(_mod97(match), _CHECKED_SCORE).otherwise(0.0) >= MIN_SCORE
    return _PROPOSED_SCORE + F.when(_near_phone_words(before, after), _CONTEXT_SCORE).otherwise(0.0) >= MIN_SCORE


def _blocks(size: Column, block: Callable[[Column, Column], Column]) -> Column:
    """Blocks of an array of ``size`` elements, each made by ``block`` from its
    first position and its length, which grows with the root of ``size``."""
    width = F.greatest(F.ceil(F.sqrt(size)), F.lit(64)).cast("int")
    return F.transform(F.sequence(F.lit(0), F.floor(size / width).cast("int")), lambda i: block(i * width + 1, width))


def _fold(blocks: Column, kind: str, start: dict[str, Column], step: Callable, enter: Callable = lambda state, block: {}) -> Column:
    """Go through all elements in order and collect arrays of type ``kind``.

    ``step`` gets the values carried so far and an element; it returns the new
    values and what to append, or null.  ``enter`` may set values anew for a
    block.  Appending copies an array, so each block collects its own.
    """
    named = lambda values: [c.alias(name) for name, c in values.items()]

    def append(state: Column, element: Column) -> Column:
        values, item = step(state, element)
        return F.struct(*named(values), F.when(item.isNull(), state["out"]).otherwise(F.array_append(state["out"], item)).alias("out"))

    def whole_block(state: Column, block: Column) -> Column:
        values = {name: state[name] for name in start} | enter(state, block)
        done = lambda inner: F.struct(*[inner[name].alias(name) for name in start], F.array_append(state["out"], inner["out"]).alias("out"))
        return F.aggregate(block, F.struct(*named(values), F.array().cast(f"array<{kind}>").alias("out")), append, done)

    return F.aggregate(blocks, F.struct(*named(start), F.array().cast(f"array<array<{kind}>>").alias("out")), whole_block, lambda state: F.flatten(state["out"]))


def _spans(kind: str, order: int) -> Column:
    """Confirmed spans of one kind, from the matches and the text between.

    The pieces between matches and the matches themselves alternate, so a
    running sum of their lengths gives each position.  Local phone numbers
    also see the text on both sides, across other matches; a confirmed number
    speaks of a phone itself, so that long lists are found to their end.
    """
    local = kind == "local_phone"
    parts = {"gap": f"_{kind}_gaps", "match": f"_{kind}_found"} | ({"after": "_after"} if local else {})
    pairs = lambda at, width: F.arrays_zip(*[F.slice(column, at, width).alias(name) for name, column in parts.items()])

    def step(state: Column, pair: Column) -> tuple[dict[str, Column], Column]:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        before = F.right(F.concat(state["before"], pair["gap"]), F.lit(_CONTEXT)) if local else F.lit("")
        ok = F.coalesce(_confirmed(kind, pair["match"], before, pair["after"] if local else F.lit("")), F.lit(False)) & pair["match"].isNotNull()
        seen = F.concat(before, F.when(ok, " phone ").otherwise(F.coalesce(pair["match"], F.lit("")))) if local else F.lit("")
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(NAMES.get(kind, kind)).alias("kind"), end.alias("end"))
        return {"at": end, "before": seen}, F.when(ok, span)

    # The size is asked of the gaps: a column used once would be merged into
    # the fold, and the text split again for each block.
    found = _fold(_blocks(F.size(f"_{kind}_gaps"), pairs), _SPAN, {"at": F.lit(0), "before": F.lit("")}, step)
    return F.when(F.size(f"_{kind}_found") > 0, found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _uncovered() -> Column:
    """Spans of ``_every`` in order, without added ones that a base span covers.

    Base spans stand first among those of one start, so the farthest end of
    the base spans so far tells whether one of them covers a span whole.
    """

    def step(state: Column, span: Column) -> tuple[dict[str, Column], Column]:
        base = span["order"] < len(BASE_KINDS)
        return {"reach": F.when(base, F.greatest(state["reach"], span["end"])).otherwise(state["reach"])}, F.when(base | (span["end"] > state["reach"]), span)

    return _fold(_blocks(F.size("_every"), lambda at, width: F.slice("_every", at, width)), _SPAN, {"reach": F.lit(0)}, step)


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Append ``pii``: confirmed spans (start, order, kind, end), by
    start, then kind in the order of ``PATTERNS``.

    Spans may overlap; those not of the ``BASE_KINDS`` are left out where one
    of these covers them whole.  Null
    and empty texts have none.  A column named ``pii`` is replaced.
    """
    text, none = F.coalesce(F.col("text"), F.lit("")), F.array().cast("array<string>")
    names = [c for c in docs.columns if c != "pii"]
    digits = F.regexp_like(text, F.lit("[0-9]"))
    matches = {kind: F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for kind, pattern in PATTERNS.items()}
    needs = {kind: F.contains(text, F.lit(_NEEDS[kind])) if kind in _NEEDS else F.col("_digits") for kind in PATTERNS}
    found = docs.select(*[docs[c] for c in names], digits.alias("_digits"))
    found = found.select("*", *[F.when(needs[kind], matches[kind]).otherwise(none).alias(f"_{kind}_found") for kind in PATTERNS])
    gaps = [F.when(F.size(f"_{kind}_found") > 0, F.split(text, pattern, -1)).otherwise(none).alias(f"_{kind}_gaps") for kind, pattern in PATTERNS.items()]
    after = F.regexp_extract_all(text, F.lit(rf"{PATTERNS['local_phone']}(?=((?s:.{{0,{_CONTEXT}}})))"), F.lit(1))
    found = found.select("*", *gaps, F.when(F.size("_local_phone_found") > 0, after).otherwise(none).alias("_after"))
    spans = [_spans(kind, i) for i, kind in enumerate(PATTERNS)]
    found = found.select(*names, F.array_sort(F.concat(*spans)).alias("_every"))
    return found.select(*names, F.when(F.size("_every") > 0, _uncovered()).otherwise(F.col("_every")).alias("pii"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the base kinds and all spans of every document."""
    found = with_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("pii", lambda s: s["order"] == BASE_KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")
    base = F.filter("pii", lambda s: s["order"] < len(BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("pii")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each span by its kind in brackets, e.g. ``[email]``.

    Overlapping spans become one replacement, named for the first of them.
    Texts without personal data, null ones included, stay as they are.
    """
    found = with_personal_data(docs)
    ends = lambda spans: F.array_max(F.transform(spans, lambda span: span["end"]))

    def enter(state: Column, block: Column) -> dict[str, Column]:
        # Positions are counted from the start of a text: cut each block's part out once.
        return {"origin": state["at"], "part": F.coalesce(F.substr(F.col("text"), state["at"] + 1, F.greatest(ends(block) - state["at"], F.lit(0))), F.lit(""))}

    def step(state: Column, span: Column) -> tuple[dict[str, Column], Column]:
        before = F.substr(state["part"], state["at"] - state["origin"] + 1, span["start"] - state["at"])
        replaced = F.concat(before, F.lit("["), span["kind"], F.lit("]"))
        values = {"at": F.greatest(state["at"], span["end"]), "origin": state["origin"], "part": state["part"]}
        return values, F.when(span["start"] >= state["at"], replaced)

    start = {"at": F.lit(0), "origin": F.lit(0), "part": F.lit("")}
    pieces = _fold(_blocks(F.size("pii"), lambda at, width: F.slice("pii", at, width)), "string", start, step, enter)
    masked = F.concat(F.array_join(pieces, ""), F.substr(F.col("text"), ends(F.col("pii")) + 1))
    text = F.when(F.size("pii") > 0, masked).otherwise(F.col("text")).alias("text")
    return found.select(*[text if c == "text" else F.col(c) for c in docs.columns if c != "pii"])
