"""Synthetic test documents and edge-case rows that every operator must handle."""

import random
import re

SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    " Two  WORDS\n",
    "no\xa0break\u2003spaces\x1care\x85not ASCII white space",
    "nul\x00byte 🙂 émigré 日本語のテキスト İstanbul ǅ",
    "it's they'll  'quoted' 12,345.6 <|endoftext|> \n\n  trailing   ",
]

# Column names that collide with the operators' own columns or require quoting.
CONFLICTING_COLUMNS = (
    "id row block result fields place pool part shard label length piece ids fingerprint component_id "
    "n_words score kept source target KEY a.b"
).split() + ["with space", "back`tick"]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_prose(seed: int, n_words: int) -> str:
    """Generate deterministic sentences that mix synthetic words with English stop words."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ja ke li mo nu pa re si to vu".split()
    words, sentence_start = [], True
    for _ in range(n_words):
        synthetic_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = (
            rng.choice("the of and to a in is that".split())
            if rng.random() < 0.3
            else synthetic_word
        )
        separator = rng.choices([" ", ", ", ". ", ".\n"], [84, 6, 8, 2])[0]
        words.append((word.capitalize() if sentence_start else word) + separator)
        sentence_start = "." in separator
    return "".join(words).strip()


def make_documents_df(spark, texts, num_partitions: int = 3):
    return spark.createDataFrame(list(enumerate(texts)), SCHEMA).coalesce(
        num_partitions
    )


def with_conflicting_columns(df):
    """Add each column in ``CONFLICTING_COLUMNS`` with the literal value 'extra'."""
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS),
    )


def reference_component_ids(ids, is_adjacent) -> dict:
    """Map each ID to the minimum ID in its connected component, with edges defined by ``is_adjacent(a, b)``."""
    component_ids: dict = {}
    for start in sorted(ids):
        stack = [] if start in component_ids else [start]
        component_ids.setdefault(start, start)
        while stack:
            current = stack.pop()
            neighbours = [
                other
                for other in ids
                if other not in component_ids and is_adjacent(current, other)
            ]
            component_ids.update(dict.fromkeys(neighbours, start))
            stack += neighbours
    return component_ids
