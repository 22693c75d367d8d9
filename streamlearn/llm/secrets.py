"""Secret scanning with a keyword prefilter, anchored regex matching and checksum validation.

Two Aho-Corasick automata each scan the text once. One finds rule keywords case-insensitively. The
other scans the text's *shape*, in which every lowercase hex digit is mapped to `h`, so secrets
without a fixed prefix can be prefiltered too. Regexes are only evaluated at prefilter hits.
"""

import base64
import json
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, permutations

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from streamlearn.llm.frames import apply_text_kernel
from streamlearn.llm.texts import Texts

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_SHAPE_TABLE = bytes.maketrans(b"0123456789abcdefh", b"h" * 16 + b"?")
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. Matches of `pattern` must start with one of `keywords` or `shapes`.

    `accepts` validates the secret: the `value` group if there is one, otherwise the whole match.
    Non-ASCII characters are replaced with `?` before matching.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    shapes: tuple[str, ...] = ()
    accepts: Callable[[str], bool] = bool

    def __post_init__(self):
        """Reject keyword and shape combinations that could produce out-of-order hits."""
        prefixes = [prefix.lower() for prefix in self.keywords + self.shapes]
        if (self.keywords and self.shapes) or any(
            a in b for a, b in permutations(prefixes, 2)
        ):
            raise ValueError(
                f"{self.kind} needs keywords or shapes, none of them inside another"
            )


def ends_in_own_crc32(token: str) -> bool:
    """Check that the last six characters are the base-62 CRC-32 of the payload after the prefix."""
    body = token.partition("_")[2]
    checksum = sum(
        _BASE62.index(digit) * 62**power for power, digit in enumerate(body[:-7:-1])
    )
    return checksum == zlib.crc32(body[:-6].encode())


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_jwt_header(token: str) -> bool:
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False


# Secrets detected by pattern alone.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        keywords=("password", "passwd", "secret", "token", "apikey", "api_key"),
        accepts=lambda value: len(value) >= 12,
    ),
    Rule(
        "access",
        r"AKIA[A-Z0-9]+",
        keywords=("akia",),
        accepts=lambda key: len(key) >= 18,
    ),
    Rule("hex", r"[0-9a-f]+", shapes=("h" * 16,)),
)

# Published token, key and card number formats, with checksum validation where available.
FORMAT_RULES = (
    Rule(
        "github",
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        keywords=("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        accepts=ends_in_own_crc32,
    ),
    Rule(
        "npm", r"\bnpm_[A-Za-z0-9]{36}\b", keywords=("npm_",), accepts=ends_in_own_crc32
    ),
    Rule(
        "card",
        r"\b[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}\b",
        shapes=tuple(separator.join(["hhhh"] * 4) for separator in ("", " ", "-")),
        accepts=passes_luhn,
    ),
    Rule(
        "jwt",
        r"(?<![\w-])eyJ[\w-]+\.[\w-]+\.[\w-]+",
        keywords=("eyj",),
        accepts=has_jwt_header,
    ),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", keywords=("xox",)),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}", keywords=("rk_live_", "sk_live_")),
    Rule("google", r"\bAIza[\w-]{35}", keywords=("aiza",)),
    Rule("url_password", r"://[^\s:/@]+:(?P<value>[^\s:/@\[]{4,})@", keywords=("://",)),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
        keywords=("-----begin ",),
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Add or replace `secrets`: a list of (kind, start, end), sorted by start and then by rule.

    Offsets are in code points, and `end` is exclusive. Each kind reports its leftmost
    non-overlapping matches, minus those its rule rejects; different kinds may overlap. Null text
    produces an empty list.
    """
    schema = "array<struct<kind: string, start: long, end: long>>"
    return docs.withColumn(
        "secrets", apply_text_kernel(_Scanner(rules).spans, text, schema)
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret with `replacement`, merging overlapping spans. Nulls are preserved.

    In assignments and URLs, only the secret value is replaced.
    """
    scanner = _Scanner(rules)
    redacted = apply_text_kernel(
        lambda texts: scanner.redacted(texts, replacement), text, "string"
    )
    return docs.withColumn(text, F.coalesce(redacted, F.col(text)))


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._keywords = _build_automaton(
            [[keyword.lower() for keyword in rule.keywords] for rule in rules]
        )
        self._shapes = _build_automaton([rule.shapes for rule in rules])

    def spans(self, texts: Texts) -> pa.Array:
        return pa.array(list(map(self._spans_of, texts.strings())), _SPANS_TYPE)

    def redacted(self, texts: Texts, replacement: str) -> pa.Array:
        """Redact each text, returning null if it has no secrets to avoid sending it back."""
        return pa.array(
            [self._redact(text, replacement) for text in texts.strings()], pa.string()
        )

    def _spans_of(self, text: str) -> list[tuple[str, int, int]]:
        spans = sorted(
            (match.start(), rule_idx, match.end())
            for rule_idx, match in self._matches(text)
        )
        return [
            (self._rules[rule_idx].kind, start, end) for start, rule_idx, end in spans
        ]

    def _redact(self, text: str, replacement: str) -> str | None:
        fragments, cursor = [], 0
        for start, end in sorted(
            _secret_span(match) for _, match in self._matches(text)
        ):
            if start >= cursor:
                fragments.append(text[cursor:start])
            cursor = max(cursor, end)
        return replacement.join([*fragments, text[cursor:]]) if fragments else None

    def _matches(self, text: str) -> Iterator[tuple[int, re.Match]]:
        """Yield (rule index, match) lazily, since a long run of digits hits at every offset."""
        # Use one byte per code point so that offsets in all three views match the original text.
        ascii_bytes = text.encode("ascii", errors="replace")
        hits = _iter_keyword_hits(
            self._keywords, ascii_bytes.lower()
        ), _iter_keyword_hits(self._shapes, ascii_bytes.translate(_SHAPE_TABLE))
        ascii_text = ascii_bytes.decode()
        last_match_end = [0] * len(self._rules)
        for start, rule_idx in chain(*hits):
            if start >= last_match_end[rule_idx] and (
                match := self._patterns[rule_idx].match(ascii_text, start)
            ):
                last_match_end[rule_idx] = match.end()
                if self._rules[rule_idx].accepts(
                    ascii_text[slice(*_secret_span(match))]
                ):
                    yield rule_idx, match


def _secret_span(match: re.Match) -> tuple[int, int]:
    return match.span(match.re.groupindex.get("value", 0))


def _build_automaton(
    keywords_by_rule: Sequence[Sequence[str]],
) -> ahocorasick.Automaton:
    rules_by_keyword = defaultdict(list)
    for rule_idx, keywords in enumerate(keywords_by_rule):
        for keyword in keywords:
            rules_by_keyword[keyword].append(rule_idx)
    automaton = ahocorasick.Automaton()
    for keyword, rule_indices in rules_by_keyword.items():
        automaton.add_word(keyword, (len(keyword), rule_indices))
    automaton.make_automaton()
    return automaton


def _iter_keyword_hits(
    automaton: ahocorasick.Automaton, data: bytes
) -> Iterator[tuple[int, int]]:
    """Yield (start offset, rule index) for each keyword occurrence."""
    hits = automaton.iter(data.decode()) if len(automaton) else ()
    return (
        (last_idx + 1 - length, rule_idx)
        for last_idx, (length, rule_indices) in hits
        for rule_idx in rule_indices
    )
