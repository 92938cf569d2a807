"""Secrets in documents, found by one pass of a combined automaton over all bytes.

The automaton of all rules runs over a whole batch of texts at once, in many
lanes that begin where no match can be under way. It leaves a mark at each byte
where a rule matches; only around long enough runs of marks are the exact
leftmost spans read off with the rule's own automaton.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.automaton import Automaton, compile_patterns
from riskloom.llm.text_arrays import flat, slices, with_columns


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret; matches whose last repetition has fewer than ``least`` characters don't count."""
    kind: str
    pattern: str
    least: int
    ignore_case: bool = False


RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 12,
               ignore_case=True),
    SecretRule("access", "AKIA[A-Z0-9]+", 14),
    SecretRule("hex", "[0-9a-f]+", 16),
    SecretRule("github", "gh[oprsu]_[A-Za-z0-9]+", 36),
    SecretRule("slack", "xox[abeprs]-[A-Za-z0-9-]+", 24),
)

LANE_BYTES = 256


@lru_cache(maxsize=4)
def _compiled(rules: tuple[SecretRule, ...]) -> tuple[Automaton, list[Automaton]]:
    together = compile_patterns([r.pattern for r in rules], [r.ignore_case for r in rules])
    return together, [compile_patterns([r.pattern], [r.ignore_case], anchored=True) for r in rules]


def mark_bytes(data: np.ndarray, rows: np.ndarray, automaton: Automaton, resets: np.ndarray) -> np.ndarray:
    """For every byte, the bits of the rules that match some stretch ending there.

    ``resets`` are the positions of bytes that no match can contain.
    """
    wanted = np.searchsorted(resets, np.arange(LANE_BYTES, len(data), LANE_BYTES))
    starts = np.union1d(rows[:-1], resets[wanted[wanted < len(resets)]] + 1)
    starts = starts[starts < len(data)]
    lengths = np.diff(np.append(starts, len(data)))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    accepts = automaton.accepts.astype(np.min_scalar_type(int(automaton.accepts.max())))  # one bit for each rule
    marks, state = np.zeros(len(data), accepts.dtype), np.zeros(len(starts), np.int64)
    width, kinds, table = automaton.table.shape[1], automaton.kinds[data].astype(np.int32), automaton.table.ravel()
    table, step = table * width, 0
    active = len(starts)
    while active > 8:
        at = starts[:active] + step
        state = table[state[:active] + kinds[at]]
        marks[at] = accepts[state // width]
        step += 1
        active = int(np.searchsorted(-lengths, -step, side="left"))
    moves, accepting = table.tolist(), accepts.tolist()
    for lane in range(active):  # the few longest go on alone
        now, begin, stop = int(state[lane]) if step else 0, int(starts[lane]) + step, int(starts[lane] + lengths[lane])
        trace = []
        for kind in kinds[begin:stop].tolist():
            now = moves[now + kind]
            trace.append(accepting[now // width])
        marks[begin:stop] = trace
    return marks


def spans_within(text: bytes, automaton: Automaton, least: int) -> Iterator[tuple[int, int]]:
    """Leftmost longest matches that don't overlap; short ones are passed over but not handed out."""
    table, kinds, accepts = automaton.table.tolist(), automaton.kinds.tolist(), automaton.accepts.tolist()
    start = 0
    while start < len(text):
        state, first, last = 0, -1, -1
        for at in range(start, len(text)):
            state = table[state][kinds[text[at]]]
            if state == automaton.dead:
                break
            if accepts[state]:
                first, last = (at if last < 0 else first), at + 1
        if last >= 0:
            if last - first >= least:
                yield start, last
            start = last
        else:
            start += 1


def scan_texts(data: np.ndarray, rows: np.ndarray,
               rules: tuple[SecretRule, ...] = RULES) -> list[tuple[int, int, int, int]]:
    """All secrets in a column of texts as (row, start, rule number, stop), sorted; bytes count from the row's start."""
    together, single = _compiled(rules)
    resets = np.flatnonzero(together.resets()[data])
    marks = mark_bytes(data, rows, together, resets)
    fresh = np.zeros(len(data) + 1, bool)  # where a row begins
    fresh[rows] = True
    found = []
    for number, rule in enumerate(rules):
        hit = (marks >> number) & 1 == 1
        opens, closes = hit & (fresh[:-1] | ~np.append(False, hit[:-1])), hit & (fresh[1:] | ~np.append(hit[1:], False))
        opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
        opens = opens[closes + 1 - opens >= rule.least]
        done = -1
        for at in opens.tolist():
            if at < done:
                continue
            row = int(np.searchsorted(rows, at, side="right")) - 1
            k = int(np.searchsorted(resets, at))
            begin = max(int(rows[row]), int(resets[k - 1]) + 1 if k else 0)
            done = min(int(rows[row + 1]), int(resets[k]) if k < len(resets) else len(data))
            for start, stop in spans_within(data[begin:done].tobytes(), single[number], rule.least):
                found.append((row, begin + start - int(rows[row]), number, begin + stop - int(rows[row])))
    return sorted(found)


def redact(text: str, secrets: list[dict], mark: str) -> str:
    """Replace every secret of a text by a mark; secrets that overlap are replaced as one."""
    pieces, upto = [], 0
    for secret in secrets:
        if secret["start"] >= upto:
            pieces += [text[upto:secret["start"]], mark]
        upto = max(upto, secret["stop"])
    return "".join([*pieces, text[upto:]])


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, mark: str | None = None) -> DataFrame:
    """Add secrets to documents (text, ...).

    ``secrets`` lists kind, start and stop (code points, exclusive) of each
    match by start, then by the order of the rules. Matches of one rule never
    overlap; those of different rules may. With a ``mark``, it replaces the
    secrets in the text, in the same pass; their places stay those in the old
    text. A null text stays null and has no
    secrets; repeated rows are scanned one by one. A column of that name is
    replaced, all others stay as they are. An empty table gives no rows.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, rows = flat(part.column("text"))
            secrets: list[list[dict]] = [[] for _ in range(part.num_rows)]
            points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            for row, start, number, stop in scan_texts(data, rows, rules):
                before = int(points[rows[row] + start] - points[rows[row]])
                secrets[row].append({"kind": rules[number].kind, "start": before, "stop": before + stop - start})
            if mark is not None and any(secrets):
                texts = [redact(text, found, mark) if found else text
                         for text, found in zip(part.column("text").to_pylist(), secrets)]
                part = with_columns(part, text=pa.array(texts, pa.string()))
            yield with_columns(part, secrets=pa.array(secrets, pa.list_(kind)))

    wide = docs.withColumns({"text": F.col("text").cast("string"), "secrets": F.lit(None).cast(
        "array<struct<kind: string, start: long, stop: long>>")})
    return wide.mapInArrow(run, wide.schema)
