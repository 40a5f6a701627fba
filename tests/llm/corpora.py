"""Small synthetic test corpora and pure Python reference implementations for computing expected results."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "row_key",
    "_route",
    "size",
    "score",
    "count",
    "line",
    "ids",
    "block",
    "copies",
    "toxic",
    "a.b",
]


def make_doc(doc_id, text, source="site", lang="en"):
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def make_documents_df(spark, rows, partitions=3):
    """Build a documents DataFrame with extra columns that test for name collisions."""
    table = pa.Table.from_pylist(list(rows), SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def labels(spark, column, values):
    return spark.createDataFrame(list(values), f"doc_id bigint, {column} int").coalesce(
        1
    )


def random_words(seed, count, vocabulary=5000):
    rng = random.Random(seed)
    return [
        f"w{rng.randrange(vocabulary)}" + "é" * rng.choice([0, 0, 1, 6])
        for _ in range(count)
    ]


def apply_random_edits(words, num_edits, seed):
    rng, edited = random.Random(seed), list(words)
    for i in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{seed}x{i}"
    return edited


def make_edge_case_rows(first_id=9000):
    """Return rows covering nulls in every column, blank texts, a very long text, and duplicates."""
    texts = [
        None,
        None,
        "",
        "",
        " \t\n",
        "one",
        "ONE",
        "é\u00a0ü 😀\0x",
        " ".join(random_words("long", 60_000)),
    ]
    rows = [make_doc(first_id + i, text) for i, text in enumerate(texts)]
    duplicate = make_doc(
        -(2**62), " ".join(random_words("repeated", 70)), source=None, lang=None
    )
    return [
        *rows,
        duplicate,
        duplicate,
        make_doc(None, " ".join(random_words("nameless", 70))),
    ]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text, size):
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold):
    """Return the Jaccard similarity of every ID pair at or above the threshold."""
    pairs = {}
    for a, b in combinations(sorted(sets), 2):
        if overlap := len(sets[a] & sets[b]):
            pairs[a, b] = Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap)
    return {
        pair: similarity
        for pair, similarity in pairs.items()
        if similarity >= threshold
    }


def find_connected_components(ids, pairs):
    component = {doc_id: doc_id for doc_id in ids}
    while unmerged_pairs := [(a, b) for a, b in pairs if component[a] != component[b]]:
        for a, b in unmerged_pairs:
            component[a] = component[b] = min(component[a], component[b])
    return component


def make_near_duplicates():
    """Return a corpus for deduplication tests.

    It contains near-duplicate clusters above and below the usual thresholds, a chain of overlapping texts,
    exact duplicates, texts that share a template, and edge cases.
    """
    texts = [random_words(seed, 30 + seed) for seed in range(40)]
    texts += [
        apply_random_edits(random_words("large", 200), seed % 7, seed)
        for seed in range(90)
    ]
    texts += [
        apply_random_edits(random_words(f"pair{seed // 2}", 150), seed % 5, seed)
        for seed in range(40)
    ]
    texts += [
        random_words("chain", 600)[8 * step : 8 * step + 200] for step in range(40)
    ]
    texts += [
        random_words("template", 120) + random_words(f"own{seed}", 5 + seed)
        for seed in range(40)
    ]
    texts += [random_words("copy", 50)] * 30 + [
        [word.upper() for word in random_words("plain", 9, vocabulary=9)],
        ["a", "b"],
        ["A", "b"],
    ]
    random.Random(0).shuffle(texts)
    return [
        make_doc(3 * i, " \n"[i % 2].join(words)) for i, words in enumerate(texts)
    ] + make_edge_case_rows()


def make_template_pages(count, template="page", first_id=0):
    """Generate 200-word pages with 20 placeholders of four possible values each. Pairwise similarity is about 0.5."""
    rng = random.Random(template)
    words = [f"{template}{position}" for position in range(200)]

    def render_page():
        return " ".join(
            word + (f"-{rng.randrange(4)}" if position % 10 == 5 else "")
            for position, word in enumerate(words)
        )

    return [make_doc(first_id + i, render_page()) for i in range(count)]
