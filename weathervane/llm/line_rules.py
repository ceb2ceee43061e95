"""Quality rules that judge lines first and then what is left of the document.

Lines of navigation, boilerplate, shouting or symbol noise are removed; a
document that loses too much of its text that way is rejected, as is one that
is very short or repeats itself.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from weathervane.llm.workers import map_texts, rewrite_texts

WHITE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
NOISE = re.compile(r"[#*$%&|<>=~^{}\[\]\\_]|([!?.])\1")
SEPARATORS = re.compile(r"\s[|»›>•·/]\s")
BOILERPLATE = re.compile(
    r"all rights reserved|cookie (?:policy|settings)|privacy policy|terms of (?:use|service)|"
    r"(?:enable|requires) javascript|click here|(?:sign|log) in to|subscribe (?:now|to our)|share this|"
    r"back to top|lorem ipsum", re.IGNORECASE)


def line_fault(line: str) -> str | None:
    """The rule that a line breaks: ``navigation``, ``punctuation``, ``boilerplate`` or none.

    Lines without words break no rule.
    """
    n_words = len(line.split())
    if not n_words:
        return None
    if 4 * len(SEPARATORS.findall(line)) >= n_words > 2:
        return "navigation"
    if n_words > 2 and 3 * sum(1 for _ in NOISE.finditer(line)) >= n_words:
        return "punctuation"
    if n_words <= 12 and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which the text has more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    inside = bytearray(len(words))
    for at, window in enumerate(windows):
        earlier = first.setdefault(window, at)
        if earlier != at:
            inside[at:at + 3] = inside[earlier:earlier + 3] = b"\1\1\1"
    return inside.count(1)


def judge(text: str | None, min_words: int, max_repeated: float, max_lost: float) -> tuple:
    """The values of :func:`apply_rules` for one text, without its id."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n_repeated = repeated_words(words)
    base_failed = len(words) < min_words or n_repeated > max_repeated * len(words)
    left = [line for line in (text or "").split("\n") if not line_fault(line)]
    clean = "\n".join(left)
    lost = 1 - len(clean.encode().translate(None, WHITE)) / max(1, len(raw.translate(None, WHITE)))
    return (len(words), len(text or "") - len(raw) + len(raw.translate(None, WHITE)),
            len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), n_repeated,
            base_failed, not base_failed and lost <= max_lost, lost, clean)


def apply_rules(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.3) -> DataFrame:
    """Counts, verdict and cleaned text of every document.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeated``
    of them in repeated three-word windows.  ``kept``: passed that, and lost
    at most ``max_lost`` of its non-space bytes with the lines that broke a
    rule.  ``clean_text`` has the other lines in their order.  Null and empty
    texts have no words and fail; repeated rows are judged alike.
    """
    return map_texts(
        docs, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, kept boolean, lost_share double, clean_text string",
        lambda: lambda doc_id, text: [(doc_id, *judge(text, min_words, max_repeated, max_lost))])


def keep_clean(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.3) -> DataFrame:
    """The documents that :func:`apply_rules` keeps, with all their columns and the cleaned text."""
    def rewrite():
        def clean(text: str | None) -> str | None:
            *_, kept, _, left = judge(text, min_words, max_repeated, max_lost)
            return left if kept else None
        return clean

    return rewrite_texts(docs, rewrite)
