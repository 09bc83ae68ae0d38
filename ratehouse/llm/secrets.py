"""Credential detection and redaction using only built-in Spark functions.

Three regexes match secrets with a known format. Other secrets are detected by two character-level, first-order Markov
chains fitted on labelled samples: one for random strings and one for ordinary identifiers. A long token is flagged
as a secret if the likelihood ratio strongly favours the random-string chain.
"""

from __future__ import annotations

import codecs
import json
import math
import string
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    explode,
    floor,
    from_json,
    get,
    initcap,
    inline,
    lit,
    log2,
    lower,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    sha1,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from ratehouse.llm.corpus import let, sample_texts, sanitize_text

PLACEHOLDER = "[REDACTED]"
SAMPLE_DOCS = 2_000
SAMPLE_BYTES = 16 << 20

# Span kinds, in tie-break order for spans with the same start.
PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_STRING_PATTERN = "[0-9a-f]{24,}"

# Character classes used in keys and identifiers. "^" is the start state of both Markov chains.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/=_-")
_STATES = "^" + "".join(_CHAR_CLASSES)
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/=_-]"
# Matches tokens of a given minimum length. "=" is only trailing padding, so a name and its value are scored separately.
_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{%d,}={0,2}"
# Interpolation weight of the character-class chain, which smooths the probabilities of unseen bigrams.
_BACKOFF_WEIGHT = 0.3
# Minimum probability of a repeated character in ordinary text (separators, placeholders), even if no sample has one.
_IDENTIFIER_REPEAT_RATE = 0.1

# Common words in source code, paths and URLs, so that the negative samples aren't limited to prose.
_CODE_WORDS = """
    abstract access account action adapter address application array attribute backup batch buffer build button cache
    callback channel check class client column command component config connection context controller count create
    current customer data default delete directory display document download element error event exception export
    factory field file filter format function get group handler header helper image import index input instance
    interface item job json key layout length library list load local manager max message method model module name
    network number object option output package page parser path process product project property provider public
    query queue read request resource response result run schema search server service session set size source
    static status stream string support system table task template test thread type update user util value
    version view window worker write
""".split()
_IDENTIFIERS_PER_DOC = 20
_DOCS_PER_TASK = 400


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios for all transitions between `_STATES` (row-major), and the detection thresholds."""

    log_ratios: tuple[float, ...]
    min_length: int = 20
    min_ratio_per_character: float = 0.5


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov chains on `samples` (token, is_secret). Only bigram counts are collected to the driver.

    Rows with a null and characters outside the token alphabet are ignored. If either class has no samples, all
    log-likelihood ratios are zero and only the regexes detect secrets.
    """
    prefixed = concat(lit("^"), "token")
    bigram = explode(
        regexp_extract_all(
            prefixed,
            lit(rf"(?=((?:\A\^|{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}))"),
            1,
        )
    )
    bigrams = samples.select(
        col("is_secret").cast("boolean"), bigram.alias("pair")
    ).dropna()
    counts = {False: Counter(), True: Counter()}
    for is_secret, chars, count in (
        bigrams.groupBy("is_secret", "pair").count().collect()
    ):
        counts[is_secret][chars] = count
    if not all(counts.values()):
        return SecretModel((0.0,) * len(_STATES) ** 2)
    secret_probs = _transition_probabilities(counts[True])
    identifier_probs = _transition_probabilities(counts[False], _IDENTIFIER_REPEAT_RATE)
    return SecretModel(
        tuple(round(math.log(p / q), 4) for p, q in zip(secret_probs, identifier_probs))
    )


def generate_training_samples(
    docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Generate synthetic training samples (token, is_secret) for an unlabelled corpus.

    Negative samples are identifiers in common naming styles, built from code words and the words of at most
    `sample_docs` documents totalling at most `sample_bytes`. Positive samples are their digests in common encodings.
    """
    sampled = sample_texts(docs, sample_docs, sample_bytes).repartition(
        sample_docs // _DOCS_PER_TASK + 1
    )
    prose_words = regexp_extract_all(lower("text"), lit(r"(?<!\S)[a-z]{2,14}(?!\S)"), 0)
    word_pools = sampled.select(
        col("draw").alias("seed"),
        explode(array(prose_words, lit(_CODE_WORDS))).alias("pool"),
    )

    def sample_words(sample_index: Column) -> Column:
        indices = [
            pmod(F.hash("seed", sample_index, lit(i)), size("pool")) for i in range(3)
        ]
        return array(*[get("pool", index) for index in indices])

    name_parts = explode(
        transform(sequence(lit(1), lit(_IDENTIFIERS_PER_DOC // 2)), sample_words)
    ).alias("parts")
    name_parts = word_pools.filter(size("pool") > 0).select(name_parts)
    year = pmod(F.hash("parts"), lit(40)) + 1990
    identifiers = [
        concat_ws("", "parts"),
        concat_ws("_", "parts"),
        upper(concat_ws("_", "parts")),
        replace(initcap(concat_ws(" ", "parts")), lit(" ")),
        concat_ws("/", "parts"),
        concat_ws("-", "parts", year.cast("string")),
    ]
    digest = sha1(concat_ws(" ", "parts"))
    encoded = base64(unhex(digest))
    alnum = translate(encoded, "+/=", "")
    secrets = [
        digest,
        upper(digest),
        encoded,
        translate(encoded, "+/=", "-_"),
        lower(alnum),
        upper(alnum),
    ]
    labelled = [
        struct(token.alias("token"), lit(tokens is secrets).alias("is_secret"))
        for tokens in (identifiers, secrets)
        for token in tokens
    ]
    return name_parts.select(inline(array(*labelled)))


def with_secret_spans(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add a `secrets` array of (kind, start, end, value_start) spans, sorted by start and then `SECRET_KINDS` order.

    Positions are zero-based code point offsets, end exclusive. An assignment's span includes its name, and
    `value_start` is the offset of the secret itself. Only spans of different kinds can overlap. Null and empty texts
    yield an empty array. Rows are scanned independently, regardless of id.
    """
    return docs.withColumn(
        "secrets", let(sanitize_text(), lambda text: _find_secret_spans(text, model))
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret value in `text` with `placeholder`, merging overlapping or adjacent values.

    No rows are dropped. Null texts and texts without secrets are unchanged.
    """

    def redact(text: Column) -> Column:
        return let(
            _find_secret_spans(text, model),
            lambda spans: when(
                size(spans) > 0, _redact_spans(text, spans, placeholder)
            ),
        )

    return docs.withColumn("text", coalesce(let(sanitize_text(), redact), "text"))


def log_likelihood_ratio(token: Column, model: SecretModel) -> Column:
    """Return the token's log-likelihood ratio, in nats, under the random-string chain versus the identifier chain."""
    log_ratios = from_json(lit(json.dumps(model.log_ratios)), "array<double>")

    def sum_log_ratios(states: Column) -> Column:
        def score_transition(state: Column, i: Column) -> Column:
            return get(
                log_ratios, coalesce(get(states, i - 1), lit(0)) * len(_STATES) + state
            )

        return aggregate(
            transform(states, score_transition), lit(0.0), lambda acc, x: acc + x
        )

    chars = regexp_extract_all(token, lit(_TOKEN_CHAR_PATTERN), 0)
    return let(
        transform(chars, lambda char: position(char, lit(_STATES)) - 1), sum_log_ratios
    )


def _transition_probabilities(
    counts: Mapping[str, int], repeat_rate: float = 0
) -> list[float]:
    """Return P(next | state) for all pairs of `_STATES` (row-major), smoothed with the character-class chain."""
    char_to_class = {
        char: char_class for char_class in ("^", *_CHAR_CLASSES) for char in char_class
    }
    state_totals = Counter()
    class_transitions = Counter()
    class_totals = Counter()
    for (state, next_state), count in counts.items():
        state_totals[state] += count
        class_totals[char_to_class[state]] += count
        class_transitions[char_to_class[state], char_to_class[next_state]] += count

    def estimate_probability(state: str, next_state: str) -> float:
        source = char_to_class[state]
        target = char_to_class[next_state]
        backoff_prob = (
            class_transitions[source, target] + 1 + class_totals[source] / 100
        ) / len(target)
        backoff_prob /= (1 + len(_CHAR_CLASSES) / 100) * class_totals[source] + len(
            _CHAR_CLASSES
        )
        bigram_prob = (
            counts[state + next_state] / state_totals[state]
            if state_totals[state]
            else backoff_prob
        )
        return (
            (1 - _BACKOFF_WEIGHT - repeat_rate) * bigram_prob
            + _BACKOFF_WEIGHT * backoff_prob
            + repeat_rate * (state == next_state)
        )

    return [
        estimate_probability(state, next_state)
        for state in _STATES
        for next_state in _STATES
    ]


def _find_secret_spans(text: Column, model: SecretModel) -> Column:
    def get_assigned_value_length(match: Column) -> Column:
        length = F.length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
        return when(length >= _MIN_VALUE_LENGTH, length)

    def get_random_token_length(token: Column) -> Column:
        length = F.length(token)
        return when(
            log_likelihood_ratio(token, model)
            >= model.min_ratio_per_character * length,
            length,
        )

    spans = concat(
        _find_pattern_spans(
            text, "assign", _ASSIGNMENT_PATTERN, get_assigned_value_length
        ),
        _find_pattern_spans(text, "access", _ACCESS_KEY_PATTERN, F.length),
        _find_pattern_spans(text, "hex", _HEX_STRING_PATTERN, F.length),
        _find_pattern_spans(
            text, "random", _TOKEN_PATTERN % model.min_length, get_random_token_length
        ),
    )
    fields = ("kind", "start", "end", "value_start")
    return transform(
        sort_array(spans),
        lambda span: struct(*[span[name].alias(name) for name in fields]),
    )


def _find_pattern_spans(
    text: Column, kind: str, pattern: str, get_secret_length: Callable[[Column], Column]
) -> Column:
    """Return the spans of the leftmost non-overlapping matches of `pattern`.

    `get_secret_length` returns the length of a match's secret suffix, or null to discard the match. Spark doesn't
    expose match offsets, so they are computed as prefix sums of the match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            (end - F.length(match)).alias("start"),
            lit(SECRET_KINDS.index(kind)).alias("order"),
            lit(kind).alias("kind"),
            end.alias("end"),
            (end - get_secret_length(match)).alias("value_start"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_sums(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
        )
        spans = zip_with(
            matches, when(size(matches) > 0, ends).otherwise(array()), build_span
        )
        return F.filter(spans, lambda span: span["value_start"].isNotNull())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan (1986). Appending to an array would take quadratic time."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )

    return let(
        values,
        lambda initial: aggregate(
            sequence(lit(0), floor(log2(size(initial)))), initial, scan_step
        ),
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Join the gaps between secret values with `placeholder`. Sorting starts and ends separately handles overlaps."""
    gap_starts = concat(array(lit(0)), sort_array(spans["end"]))
    gap_ends = concat(sort_array(spans["value_start"]), array(F.length(text)))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: struct(start.alias("start"), (end - start).alias("size")),
    )
    gaps = F.filter(gaps, lambda gap, i: (gap["size"] > 0) | i.isin(0, size(spans)))

    # UTF-32 is fixed-width, so code points can be indexed without a scan. The BOM preserves a leading U+FEFF.
    def extract_gap(utf32: Column, gap: Column) -> Column:
        gap_bytes = substring(utf32, 4 * gap["start"] + 1, 4 * gap["size"])
        return decode(concat(lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")

    gap_texts = let(
        encode(text, "UTF-32"),
        lambda utf32: transform(gaps, lambda gap: extract_gap(utf32, gap)),
    )
    return array_join(gap_texts, placeholder)
