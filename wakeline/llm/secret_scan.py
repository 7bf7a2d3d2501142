"""Detect secrets in text and code using regex patterns and compression-based entropy estimates.

Patterns cover only known formats, but all generated secrets are unpredictable from their context. Each long string
or quoted value that follows a sensitive keyword, and each private key body, is therefore compressed with Zstandard,
primed with common identifiers and the surrounding text. A random string of any length cannot be encoded in much
less than log2(alphabet size) bits per character; an identifier takes fewer bits, because its words are either known
or spelled like natural words.
Each document is scanned independently and in full, so no shuffle is needed.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import text_or_empty

# Tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "novel")
SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, novelty: double, match_start: bigint>>"

# Words that commonly appear in source code identifiers and configuration keys.
COMMON_IDENTIFIERS = tuple("""
    access account action adapter address admin algorithm application argument attribute authentication authorization
    backend bucket buffer builder cache callback certificate change channel check client cluster column command config
    configuration connection constant content context control controller cookie count create credentials current custom
    data database default delete development directory disabled dummy element enabled encoded encryption endpoint
    environment error event example exception expiration expired external factory field file filter format from
    function generate generator handler header helper here identifier index information input insert instance internal
    invalid length list load local location login manager message method missing model module name number object
    options output parameter parser password path placeholder policy private production project property provider
    public query random read refresh registry replace request required reset resolver resource response result sample
    secret security server service session settings signature source storage store stream string system target
    template test timeout token type update user validation validator value variable version with write your
    """.split())

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 12
_TOKEN_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}
_LONG_STRING_PATTERN = re.compile(r"[A-Za-z0-9+/_.~-]{16,}={0,2}")
# Quoted values may contain any punctuation. A private key body is a candidate regardless of context.
_QUOTED_STRING_PATTERN = re.compile(
    r""""((?:\\"|[!#-~]){16,})(?=")|'((?:\\'|[!-&(-~]){16,})(?=')"""
)
_LINE_BREAK_PATTERN = r"(?:\s|\\[rn])"
_PRIVATE_KEY_PATTERN = re.compile(
    rf"""-----BEGIN\x20[A-Z0-9\x20]{{0,24}}PRIVATE\x20KEY(?:\x20BLOCK)?-----{_LINE_BREAK_PATTERN}*+
    (?:[\w-]+:\x20[^\n\\]*+{_LINE_BREAK_PATTERN}++)*+
    ([\w+/=]{{16,}}+(?:{_LINE_BREAK_PATTERN}++(?:[\w+/=]{{16,}}+|[\w+/=]++(?={_LINE_BREAK_PATTERN}*+(?:-----END|=))))*+)""",
    re.VERBOSE | re.ASCII,
)
# A candidate must directly follow either a sensitive keyword plus punctuation, or the username in a URL. The value
# may be on the next line if the punctuation indicates that the statement continues.
_SENSITIVE_CONTEXT_PATTERN = re.compile(
    r"""(?:(?:(?<![a-zA-Z])(?i:auth|basic|key|pass|pwd)|Auth|Key|(?i:apikey|authorization|bearer|credential|passphrase
    |passwd|password|secret|signature|token))(?:s|[_A-Z0-9-][\w-]{0,24})?(?:\x20is)?
    (?:[\x20\t"'`:=>()\[\],]{1,12}|[\x20\t"'`\]]{0,8}[:=(][\x20\t"'`=(\[|>\\-]{0,8}\r?\n[\x20\t]*(?:-\x20)?["'`]?)
    |://[^\s/:@]+:)\Z""",
    re.VERBOSE | re.ASCII,
)
_SENSITIVE_CONTEXT_CHARS = 96
# Characters that do not normally appear in identifiers, paths or URLs.
_SPECIAL_CHAR_PATTERN = re.compile(r"[^\w+/.~=:-]")
_ALPHANUMERIC_RUN_PATTERN = re.compile(r"[A-Za-z0-9]{16,}")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_VARIABLE_PATTERN = re.compile(
    r"^[\x20\t]*([A-Za-z_]\w*)\x20*=\x20*[^\s=]", re.MULTILINE | re.ASCII
)
_COMPRESSION_LEVEL = 19


class _CharBigramModel:
    """Character bigram model of the given words. Recognizes identifiers that Zstandard has not seen."""

    # 26 letters, 10 digits and the word boundary.
    _SYMBOLS = 37

    def __init__(self, words: Sequence[str]) -> None:
        self._pairs = Counter(
            bigram for word in words for bigram in pairwise(f" {word.lower()} ")
        )
        self._counts = Counter(first for first, _ in self._pairs.elements())
        self._total = self._counts.total()

    def is_name(self, string: str) -> bool:
        """Return whether the string is more likely to be a sequence of words than random characters."""
        words = _WORD_PATTERN.findall(string)
        case_bits = sum(2 * (not word.islower()) for word in words)
        bigrams = (bigram for word in words for bigram in pairwise(f" {word.lower()} "))
        special_char_bits = 8 * len(_SPECIAL_CHAR_PATTERN.findall(string))
        return case_bits + special_char_bits - sum(
            math.log2(self._chance(*bigram)) for bigram in bigrams
        ) < _random_entropy_bits(string)

    def _chance(self, first: str, second: str) -> float:
        """Return P(second | first), smoothed towards the unigram probability when ``first`` is rare."""
        unigram_prob = (self._counts[second] + 1) / (self._total + self._SYMBOLS)
        return (self._pairs[first, second] + self._SYMBOLS * unigram_prob) / (
            self._counts[first] + self._SYMBOLS
        )


@dataclass(frozen=True)
class SecretScanner:
    """Detect secrets by pattern and by novelty score.

    Novelty is a string's encoded size relative to that of a random string with the same alphabet and length.
    ``context`` is the number of surrounding characters used on each side.
    """

    min_novelty: float = 0.85
    context: int = 1024
    identifiers: Sequence[str] = COMMON_IDENTIFIERS

    def spans(self, text: Column) -> Column:
        """Return the secret spans (:data:`SPANS_SCHEMA`) of a non-null text, as end-exclusive code point offsets."""

        @F.arrow_udf(SPANS_SCHEMA)
        def find_spans_udf(texts: pa.Array) -> pa.Array:
            fields = {
                "kind": pa.string(),
                "start": pa.int64(),
                "end": pa.int64(),
                "novelty": pa.float64(),
            }
            fields["match_start"] = pa.int64()
            return pa.array(
                [spans for _, spans in self._scan(texts)], pa.list_(pa.struct(fields))
            )

        return find_spans_udf(text)

    def masked(self, text: Column, mask: str) -> Column:
        """Replace each merged secret span with ``mask``. Return null for clean text to avoid serializing it back."""

        @F.arrow_udf("string")
        def mask_udf(texts: pa.Array) -> pa.Array:
            masked = [
                _mask_spans(text, spans, mask) if spans else None
                for text, spans in self._scan(texts)
            ]
            return pa.array(masked, pa.string())

        return mask_udf(text)

    def _scan(self, texts: pa.Array) -> Iterator[tuple[str, list[tuple]]]:
        case_variants = (
            to_case(word)
            for to_case in (str.lower, str.capitalize, str.upper)
            for word in self.identifiers
        )
        known = zstandard.ZstdCompressionDict(
            "_".join(case_variants).encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        known.precompute_compress(level=_COMPRESSION_LEVEL)
        compressor = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, dict_data=known, write_content_size=False
        )
        bigram_model = _CharBigramModel(self.identifiers)
        for scalar in texts:
            text = scalar.as_py()
            spans = _find_pattern_spans(text)
            known = {(start, end) for _, start, end, *_ in spans}
            last_end = 0
            # For nested candidates, report only the widest one that meets the novelty threshold.
            for start, end in sorted(
                _find_candidate_spans(text, known), key=lambda span: (span[0], -span[1])
            ):
                if (
                    end > last_end
                    and (
                        novelty := self._novelty(
                            compressor, bigram_model, text, start, end
                        )
                    )
                    is not None
                ):
                    spans.append(("novel", start, last_end := end, novelty, start))
            yield text, sorted(
                spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]))
            )

    def _novelty(
        self,
        compressor: zstandard.ZstdCompressor,
        bigram_model: _CharBigramModel,
        text: str,
        start: int,
        end: int,
    ) -> float | None:
        """Return the candidate's novelty score, or None if it is not a secret.

        Long alphanumeric runs within it are also scored, so that a readable prefix cannot hide a key.
        """
        # An assignment target in nearby code is an identifier, however random it looks.
        if text[start:end] in _VARIABLE_PATTERN.findall(
            text, max(0, start - self.context), end + self.context
        ):
            return None
        run_spans = (
            match.span()
            for match in _ALPHANUMERIC_RUN_PATTERN.finditer(text, start, end)
        )
        for span in dict.fromkeys([(start, end), *run_spans]):
            if not bigram_model.is_name(substring := text[slice(*span)]):
                novelty = min(
                    self._added_bits(compressor, text, *span),
                    _alphabet_encoding_bits(substring),
                ) / _random_entropy_bits(substring)
                if novelty >= self.min_novelty:
                    return novelty
        return None

    def _added_bits(
        self, compressor: zstandard.ZstdCompressor, text: str, start: int, end: int
    ) -> int:
        """Return the number of bits the candidate adds to the compressed size of its context.

        A change in Zstandard's coding tables can offset most of a short string's cost, but rarely for both orderings
        of the context, so the larger result is used.
        """
        candidate, size_deltas = text[start:end], []
        context_parts = (
            text[end : end + self.context],
            text[max(0, start - self.context) : start],
        )
        for ordered_parts in (context_parts, context_parts[::-1]):
            # Remove other occurrences so that a repeated secret does not compress against itself.
            context_bytes = "\n".join(ordered_parts).replace(candidate, "").encode()
            size_deltas.append(
                len(compressor.compress(context_bytes + candidate.encode()))
                - len(compressor.compress(context_bytes))
            )
        return 8 * max(size_deltas)


def find_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id and ``spans``, ordered by start and then by :data:`SECRET_KINDS`.

    ``assign`` is a value of 12 or more characters assigned to a password, secret, token or API key, ``access`` an
    access key id, ``hex`` a run of 16 or more hexadecimal digits, and ``novel`` a secret detected only by compression.
    ``start`` is the offset of the secret and ``match_start`` that of the full match, which for ``assign`` begins at
    the keyword. Spans of different kinds may overlap. Null or empty text has no spans, ids are passed through
    unchanged, duplicate rows get the same spans, empty input returns no rows, and other columns are not read.
    """
    return docs.select(id_col, scanner.spans(text_or_empty(text_col)).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    mask: str = "<SECRET>",
    text_col: str = "text",
) -> DataFrame:
    """Return ``docs`` with secrets replaced by ``mask``. Texts without secrets, including nulls, are unchanged."""
    return docs.withColumn(
        text_col, F.coalesce(scanner.masked(text_or_empty(text_col), mask), text_col)
    )


def _find_pattern_spans(text: str) -> list[tuple]:
    assignments = [
        ("assign", match, 2)
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH
    ]
    tokens = [
        (kind, match, 0)
        for kind, pattern in _TOKEN_PATTERNS.items()
        for match in pattern.finditer(text)
    ]
    return [
        (kind, *match.span(secret_group), None, match.start())
        for kind, match, secret_group in assignments + tokens
    ]


def _find_candidate_spans(
    text: str, pattern_spans: set[tuple[int, int]]
) -> set[tuple[int, int]]:
    """Return spans that are long enough to score, appear in a sensitive context, and are not in ``pattern_spans``."""
    long_matches = (
        match
        for match in _LONG_STRING_PATTERN.finditer(text)
        if match.span() not in pattern_spans
    )
    spans = [
        (match.start(), match.start() + len(match[0].rstrip(".")))
        for match in long_matches
    ]
    spans += [
        match.span(match.lastindex) for match in _QUOTED_STRING_PATTERN.finditer(text)
    ]
    sensitive_spans = {
        (start, end)
        for start, end in spans
        if end - start >= 16
        and _SENSITIVE_CONTEXT_PATTERN.search(
            text, max(0, start - _SENSITIVE_CONTEXT_CHARS), start
        )
    }
    return (
        sensitive_spans
        | {match.span(1) for match in _PRIVATE_KEY_PATTERN.finditer(text)}
    ) - pattern_spans


def _random_entropy_bits(string: str) -> float:
    """Return the entropy in bits of a random string with the same length and character classes."""
    unique_chars = set(string)
    n_letters = (
        6
        if {char.lower() for char in unique_chars if char.isalpha()} <= set("abcdef")
        else 26
    )
    class_sizes = {str.isdigit: 10, str.islower: n_letters, str.isupper: n_letters}
    alphabet_size = sum(
        class_size
        for in_class, class_size in class_sizes.items()
        if any(map(in_class, unique_chars))
    )
    alphabet_size += sum(not char.isalnum() for char in unique_chars)
    # With this much repetition, nearly the whole alphabet has been observed. Assume at least 10 symbols (the digits).
    if len(string) >= 3 * len(unique_chars):
        alphabet_size = max(10, len(unique_chars))
    return len(string) * math.log2(alphabet_size)


def _alphabet_encoding_bits(string: str) -> float:
    """Return the bits needed to store the string's alphabet plus one index per character.

    This caps the compression estimate, because Zstandard overestimates the cost of short placeholders.
    """
    alphabet_size = len(set(string))
    return 8 * alphabet_size + len(string) * math.log2(alphabet_size)


def _mask_spans(text: str, spans: list[tuple], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
