"""Pseudonymise personal data (PII) with realistic, format-preserving surrogates.

An entity is an e-mail address, a phone, card, account or social security number, an IPv4 address, or a given name
or surname. Its surrogate is derived from a keyed hash and preserves its type, script, gender and format: a card
passes the Luhn check, and a phone number keeps its punctuation and the start of its country code. An account number
is any other 16-digit number, such as a mistyped card, which is nearly as sensitive; its surrogate is never a valid card.

All mentions of an entity get the same surrogate, across formats and documents. Corpus-wide collision checks ensure
that distinct entities get distinct surrogates and that no surrogate matches a real entity in the corpus. Given names
are exempt from the latter guarantee: they are permuted within their script and gender.
"""

import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from streetgauge.functions.values import evaluate_once
from streetgauge.llm.names import (
    GENDERED_SUFFIXES,
    GIVEN_NAMES,
    REPLACEMENT_ALPHABETS,
    HONORIFICS,
)
from streetgauge.llm.text import constant, let, hash_bucket, total
from streetgauge.sources.scratch import Writer, scratch_tables, written

MAX_ATTEMPTS = 64
# After this many collisions a surrogate may be longer than its entity, since short values can be exhausted.
_SAME_LENGTH_ATTEMPTS = 2

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "card": r"(?=[2-6])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    # Exclude the fractional digits of a number and lists of years.
    "account": r"(?<!\d\.)\d{16}|(?!(?:(?:1[89]|20)\d\d[ -]){3})\d{4}(?:[ -]\d{4}){3}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .-]?\d){8,13}",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
}
KINDS = (*PATTERNS, "given_name", "surname")
_NUMERIC_KINDS = ("card", "account", "ssn", "phone")

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_CAPITALISED_WORD = r"(?:Ma?c|O')?\p{Lu}\p{Ll}{1,40}"
_HONORIFIC_PREFIX = (
    rf"(?:(?:{'|'.join(HONORIFICS)})\.? ){{1,3}}(?:{_CAPITALISED_WORD} )?"
)
_GIVEN_NAME_PREFIX = rf"(?:(?:{'|'.join(_ALL_GIVEN_NAMES)}) ){{1,3}}(?:\p{{Lu}}\. )?"
# The lookahead rejects most words before the long alternations are tried.
_FULL_NAME = rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?:{_HONORIFIC_PREFIX}|{_GIVEN_NAME_PREFIX}){_CAPITALISED_WORD}(?:-{_CAPITALISED_WORD})?"
_ENTITY_KEY = ["kind", "identity"]


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add or overwrite ``entities``: each mention's kind, in order.

    A name is detected by a preceding honorific or known given name; its parts are then replaced throughout that
    document. Anyone with the ``key`` can test guesses at the original values, and Spark exposes it in query plans.

    Null texts and texts without entities are unchanged and get an empty ``entities`` array. All rows are kept, even
    with duplicate or null ids; other columns pass through, and empty input gives empty output.
    """
    if not key:
        raise ValueError("surrogates need a key")
    doc_key = struct("doc_id", xxhash64("text").alias("hash"))
    rows = docs.select(struct("*").alias("row"), doc_key.alias("document"))
    text = col("row.text")
    with scratch_tables(docs.sparkSession) as write:
        mentions = write(_extract_mentions(rows.select("document", text)))
        detected = mentions.where(col("kind").isNotNull())
        surrogates = _assign_surrogates(
            write(detected.select(*_ENTITY_KEY).distinct()), key, write
        )
        replaced = (
            detected.join(surrogates, _ENTITY_KEY)
            .withColumn("surface", _format_surrogate())
            .select(*mentions.columns)
        )
        sorted_edits = sort_array(
            collect_set(struct("number", "surface", "kind"))
        ).alias("edits")
        edits = (
            replaced.union(mentions.where(col("kind").isNull()))
            .groupBy("document", "has_names")
            .agg(sorted_edits)
        )
        edits = written(edits)

    gaps = when(col("has_names"), split(text, _candidate_pattern(True))).otherwise(
        split(text, _candidate_pattern(False))
    )
    new_text = concat_ws(
        "",
        zip_with(
            gaps, "edits.surface", lambda gap, surface: concat_ws("", gap, surface)
        ),
    )
    overrides = {"text": when(col("edits").isNotNull(), new_text).otherwise(text)}
    output_cols = [
        overrides.get(name, col("row")[name]).alias(name)
        for name in docs.columns
        if name.lower() != "entities"
    ]
    entities = coalesce(array_compact("edits.kind"), array()).alias("entities")
    # The edits grow with the corpus, so never broadcast them; a shuffle hash join avoids sorting the texts.
    return rows.join(edits.hint("shuffle_hash"), "document", "left").select(
        *output_cols, entities
    )


def _with_word_boundaries(pattern: str) -> str:
    return rf"(?<![\p{{L}}\p{{N}}])(?:{pattern})(?![\p{{L}}\p{{N}}])"


def _candidate_pattern(has_names: bool) -> str:
    """Build the regex for candidate entities. If ``has_names`` is set, it also matches every capitalised word."""
    return _with_word_boundaries(
        "|".join([*PATTERNS.values(), *[_CAPITALISED_WORD] * has_names])
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per candidate, with its position ``number``, nullable ``kind`` and normalised ``identity``."""

    def find_all(pattern: str) -> Column:
        return regexp_extract_all("text", lit(pattern), 0)

    name_parts = flatten(
        transform(
            find_all(_with_word_boundaries(_FULL_NAME)),
            lambda name: split(name, "[ .-]+"),
        )
    )
    with_names = texts.withColumn(
        "names",
        evaluate_once(array_except(name_parts, constant(HONORIFICS, "array<string>"))),
    )
    has_names = size("names") > 0
    candidates = when(has_names, find_all(_candidate_pattern(True))).otherwise(
        find_all(_candidate_pattern(False))
    )
    exploded = with_names.select("*", posexplode(candidates).alias("number", "surface"))

    surface, kind = col("surface"), col("kind")
    digits = regexp_replace(surface, r"\D", "")
    checks = {
        name: surface.rlike(f"^(?:{pattern})$") for name, pattern in PATTERNS.items()
    }
    checks["card"] &= when(checks["card"], _luhn_sum(digits) % 10 == 0)
    checks |= {
        "given_name": surface.isin(_ALL_GIVEN_NAMES),
        "surname": array_contains("names", surface),
    }
    identity = (
        when((kind == "phone") & ~surface.startswith("+"), lpad(digits, 11, "1"))
        .when(kind.isin(*_NUMERIC_KINDS), digits)
        .otherwise(lower(surface))
    )
    classified = exploded.withColumn(
        "kind", coalesce(*(when(check, name) for name, check in checks.items()))
    )
    return classified.withColumns({"has_names": has_names, "identity": identity}).drop(
        "text", "names"
    )


def _assign_surrogates(entities: DataFrame, key: str, write: Writer) -> DataFrame:
    """Assign each entity a unique ``surrogate``, retrying on collisions with real entities or other surrogates."""
    is_given_name = col("kind") == "given_name"
    mapped_name = constant(_build_given_name_mapping(key), "map<string, string>")[
        col("identity")
    ]
    assignments = [entities.where(is_given_name).withColumn("surrogate", mapped_name)]
    pending = entities.where(~is_given_name)
    reserved = entities.selectExpr("kind", "identity AS surrogate")
    for attempt in range(MAX_ATTEMPTS):
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)
        candidates = pending.withColumn(
            "surrogate", evaluate_once(_generate_surrogate(key, attempt))
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        accepted = write(
            available.groupBy("kind", "surrogate").agg(
                F.min("identity").alias("identity")
            )
        )
        pending = write(pending.join(accepted, _ENTITY_KEY, "left_anti"))
        reserved = reserved.union(accepted.select("kind", "surrogate"))
        assignments.append(accepted)
    raise RuntimeError(
        f"the corpus holds nearly every possible {pending.first().kind}, so none is free as a surrogate"
    )


def _build_given_name_mapping(key: str) -> dict[str, str]:
    """Map each given name to the next in its list, in HMAC order. The mapping is one-to-one with no fixed points."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        mapping |= zip(cycle, cycle[1:] + cycle[:1], strict=True)
    return mapping


def _generate_surrogate(key: str, attempt: int) -> Column:
    """Generate an entity's candidate surrogate for this attempt, in the same normalised form as ``identity``."""
    kind, identity = col("kind"), col("identity")
    padding = max(attempt + 1 - _SAME_LENGTH_ATTEMPTS, 0)

    def extract(pattern: str) -> Column:
        return regexp_extract(identity, pattern, 1)

    def make_seed(value: Column, attempt: int = attempt) -> Column:
        return sha2(concat_ws(":", lit(key), lit(str(attempt)), kind, value), 256)

    # Addresses in the same domain share a surrogate domain, and gendered forms of a surname share a surrogate stem.
    domain = extract(r"(@.*\.)")
    stem = extract(f"^(.{{2,}}?)(?:{'|'.join(GENDERED_SUFFIXES)})?$")
    local_part = _randomize_characters(
        concat(extract("(.*)@"), lit("0" * padding)), make_seed(identity)
    )
    account = concat(
        extract(r"^(\d)"),
        _randomize_characters(extract(r"^\d(\d*)\d$"), make_seed(identity)),
    )
    area_digit = (hash_bucket(8, make_seed(identity)) + 2).cast("string")
    by_kind = {
        "email": concat(
            local_part,
            _randomize_characters(domain, make_seed(domain, 0)),
            extract(r"\.([^.]*)$"),
        ),
        "card": let(account, _append_check_digit),
        "account": let(
            account,
            lambda digits: _append_check_digit(
                digits, error=hash_bucket(9, make_seed(identity)) + 1
            ),
        ),
        "ssn": _randomize_characters(identity, make_seed(identity)),
        "phone": concat(
            extract(r"^([17]|\d\d)"),
            area_digit,
            _randomize_characters(
                extract(r"^(?:[17]|\d\d)\d(.*)"), make_seed(identity)
            ),
        ),
        "ip": let(
            make_seed(identity),
            lambda seed: _generate_ip_address(identity, seed, any_length=padding > 0),
        ),
        "surname": concat(
            _randomize_characters(concat(stem, lit("an" * padding)), make_seed(stem)),
            substr(identity, length(stem) + 1),
        ),
    }
    return coalesce(
        *(when(kind == name, surrogate) for name, surrogate in by_kind.items())
    )


def _randomize_characters(original: Column, seed: Column) -> Column:
    """Replace each letter and digit with a random one of the same class, so that words stay pronounceable."""

    def replace_char(seed_value: Column, char: Column, index: Column) -> Column:
        replacements = [
            when(
                char.rlike(pattern),
                substring(
                    lit(alphabet), hash_bucket(len(alphabet), seed_value, index) + 1, 1
                ),
            )
            for pattern, alphabet in REPLACEMENT_ALPHABETS.items()
        ]
        return coalesce(*replacements, char)

    chars = split(original, "")
    return concat_ws(
        "",
        let(
            seed,
            lambda seed_value: transform(
                chars, lambda char, i: replace_char(seed_value, char, i)
            ),
        ),
    )


def _generate_ip_address(original: Column, seed: Column, any_length: bool) -> Column:
    def replace_octet(octet: Column, index: Column) -> Column:
        lower_bound = lit(0) if any_length else lit([0, 10, 100])[length(octet) - 1]
        upper_bound = lit(256) if any_length else lit([10, 100, 256])[length(octet) - 1]
        return (lower_bound + hash_bucket(upper_bound - lower_bound, seed, index)).cast(
            "string"
        )

    return concat_ws(".", transform(split(original, r"\."), replace_octet))


def _luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum, which is a multiple of 10 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .try_cast("int")
        )

    return total(transform(split(reverse(digits), ""), weight_digit))


def _append_check_digit(account: Column, error: Column | int = 0) -> Column:
    return concat(
        account, pmod(error - _luhn_sum(concat(account, lit("0"))), 10).cast("string")
    )


def _format_surrogate() -> Column:
    """Format the surrogate to match the original mention's punctuation (numeric kinds) or letter case (others)."""
    surface = col("surface")
    surrogate = col("surrogate")
    separators = split(surface, r"\d")
    digits = split(right(surrogate, size(separators) - 1), "")
    punctuated = zip_with(
        separators, digits, lambda separator, digit: concat_ws("", separator, digit)
    )
    char_arrays = split(surface, ""), split(surrogate, "")
    case_matched = zip_with(
        *char_arrays,
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    return concat_ws(
        "", when(col("kind").isin(*_NUMERIC_KINDS), punctuated).otherwise(case_matched)
    )
