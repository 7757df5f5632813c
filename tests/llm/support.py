"""Small test corpora and brute-force reference implementations of each operator."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_sample_dir

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "text_hash",
    "kept",
    "position",
    "spans",
    "left",
    "group",
    "p",
    "ids",
    "copy",
    "host",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two  words",
    "Ünïcode ÄND İ \u212aſ 😀 text\xa0with\u2003other\x85spaces\x1cand\x00nul",
    "x" * 100_000,
]


def make_df(
    spark,
    rows,
    num_partitions=3,
    schema=(("doc_id", pa.int64()), ("text", pa.string())),
):
    """Build a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(schema)
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        num_partitions
    )


def read_sample_rows(name, *columns, scale_factor="sf0.001"):
    table = pq.read_table(
        f"{get_sample_dir(scale_factor)}/{name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def collect_by_id(df, *columns):
    """Collect `columns` into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: tuple(row[1:]) for row in rows}


def generate_words(seed, n_words):
    """Generate synthetic words that do not overlap across seeds."""
    rng = random.Random(seed)
    return [f"w{rng.getrandbits(32):x}" for _ in range(n_words)]


def digest(text):
    return sha256(text.encode()).hexdigest()


def lower(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_exact_duplicates(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[lower(text)].append(doc_id)
    return {
        doc_id: (max(ids), len(ids), doc_id == max(ids), digest(text))
        for text, ids in groups.items()
        for doc_id in ids
    }


def shingles(text):
    tokens = words(lower(text))
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def reference_near_duplicates(docs):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and 100 * overlap
            >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and components[a] != components[b]
        ):
            min_label, max_label = sorted((components[a], components[b]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return {
        doc_id: (len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in components.items()
    }


def reference_substring_dedup(docs, length=35):
    doc_tokens = {doc_id: words(text) for doc_id, text in docs}
    doc_ngrams = {
        doc_id: list(zip(*(tokens[i:] for i in range(length))))
        for doc_id, tokens in doc_tokens.items()
    }
    counts = Counter(ngram for ngrams in doc_ngrams.values() for ngram in ngrams)
    result = {}
    for doc_id, tokens in doc_tokens.items():
        starts = [
            start for start, ngram in enumerate(doc_ngrams[doc_id]) if counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        result[doc_id] = (
            len(tokens),
            len(removed),
            " ".join(word for i, word in enumerate(tokens) if i not in removed),
        )
    return result


def reference_contamination(docs, items, window=10):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index, result = defaultdict(set), {}
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(tokens) - window + 1, 1) if tokens else 0):
            ngram_index[tuple(tokens[start : start + window])].add(str(item_id))
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in docs):
        matched_positions, matched_items = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if (ngram := tuple(tokens[start : start + length])) in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_items |= ngram_index[ngram]
        result[doc_id] = (
            len(tokens),
            len(matched_positions),
            sorted(matched_items),
            bool(matched_positions),
        )
    return result


def reference_line_dedup(docs):
    def normalize(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_lines = {doc_id: (text or "").split("\n") for doc_id, text in docs}
    first_seen_in = {}
    result = {}
    for doc_id, lines in sorted(doc_lines.items()):
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10
            or first_seen_in.setdefault(normalize(line), doc_id) == doc_id
        ]
        result[doc_id] = len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)
    return result


def rule_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, re.I, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 0, 20),
        ("hex", "[0-9a-f]+", 0, 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, flags, group, min_length in rules
        for match in re.finditer(pattern, text or "", flags | re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_url_verdict(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule), len(rule_host), rule, verdict)
        for rule, verdict in rules.items()
        for rule_host in [rule.partition("/")[0]]
        if f".{host}".endswith(f".{rule_host}")
        and path.startswith(rule[len(rule_host) :])
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, "allow"))
