"""Small test corpora. All text, including the insults and malformed characters, is synthetic."""

import random
import re
import string

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er on an ing st ed",
    "de": "sch ein ung keit ü be ach",
    "fr": "eau é que oi ment ç aux",
}
INSULTS = ["idiot", "stupid", "loser", "trash", "worthless"]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words, lang="en"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def document_table(rows):
    """Build an Arrow table from texts, which get sequential IDs, or ``(doc_id, text, lang, source)`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row, "en", "web")
        for doc_id, row in enumerate(rows)
    ]
    rows = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row, strict=True)) for row in rows],
        DOCUMENT_SCHEMA,
    )


def make_documents_df(spark, rows):
    return spark.createDataFrame(document_table(rows)).coalesce(2)


# Nulls in every column, empty and blank texts, special characters, a very long text, and duplicate texts, IDs and rows.
EDGE_CASE_DOCUMENTS = [
    (0, None, "en", "web"),
    (1, "", None, "web"),
    (2, " \t\r\n\x0b\x0c", "de", None),
    (3, "123 !!! 4.5", "en", "web"),
    (4, "İ ẞ ǅ é a\xa0b \x00 \U0001f600 中文 <|endoftext|> it's", "fr", ""),
    (5, generate_text(5, 30_000), "en", "books"),
    (6, generate_text(6, 40, "de"), "de", None),
    (7, generate_text(7, 40), "en", "web"),
    (7, generate_text(7, 40), "en", "web"),
    (7, generate_text(8, 30), "en", "web"),
    (-9, generate_text(7, 40), "en", "books"),
    (None, generate_text(9, 25, "fr"), "fr", "web"),
    (2**62, "one", "en", "web"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "score predicted Size shard slot taken target row keys node term range group lot amount id a.b".split()


def make_edge_case_documents_df(spark):
    table = document_table(EDGE_CASE_DOCUMENTS)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["mine"] * len(table)))
    return spark.createDataFrame(table).coalesce(2)


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
