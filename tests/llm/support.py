"""Small test corpora. All texts, addresses and credentials in these tests are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "one",
    "Two  Words",
    "It's I'LL don't've 'quoted' 12,345.60 ... !?",
    "Crème brûlée, cre\u0300me; İstanbul ΟΔΥΣΣΕΥΣ Straße ǅ J\u030c",
    "漢字と かな。😀😀 emoji\u200d🙂 no\u00a0break\u2003em\x85next\x1cfile\x00nul\ufeffmark\u00adsoft",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|",
    "a" * 3_001 + " " + "ab" * 40,
    "line one\nline one\n\n \nline one \nline one\r\nline one\n",
]

# Column names that collide with the operators' output and intermediate columns.
COLLIDING_COLUMNS = "value body words found spans score ids size shard source_size blob_id fingerprint verdict rule host".split()

_SYLLABLES = "ba ke lo mi nu ra se ti vo wen dor ish and the".split()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(chance, words):
    """Generate sentences and paragraphs of random synthetic words."""
    parts = []
    for index in range(words):
        word = "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 3)))
        starts_sentence = not parts or parts[-1][-2] == "."
        separator = (
            chance.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3])[0]
            if index < words - 1
            else "."
        )
        parts.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(parts)


def junk(chance, words):
    """Generate low-quality text that resembles a navigation menu, spam or a garbled page."""
    tokens = prose(chance, words).split(" ")
    return chance.choice(
        [
            " | ".join(tokens),
            " ".join(word + chance.choice("#$%&*") * 3 for word in tokens),
            " ".join(f"{word.upper()}!!" for word in tokens[:12] * 5),
        ]
    )


def make_labelled_corpus(seed, count):
    """Generate (text, quality label) pairs, where every fourth text is low quality and labelled 0."""
    rng = random.Random(seed)
    return [
        ((prose if n % 4 else junk)(rng, rng.randint(40, 300)), int(n % 4 > 0))
        for n in range(count)
    ]


def make_document_table(texts, ids=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    char_counts = [text and len(text) or 0 for text in texts]
    return pa.table(
        [
            list(ids),
            list(texts),
            [None] * len(texts),
            sources or ["web"] * len(texts),
            char_counts,
        ],
        DOCUMENT_SCHEMA,
    )


def documents(spark, texts, ids=None, sources=None):
    """Create a DataFrame of documents, numbered from 0 unless ``ids`` is given."""
    return spark.createDataFrame(make_document_table(texts, ids, sources)).coalesce(2)


def make_label_table(labels):
    return pa.table(
        {
            "doc_id": pa.array(range(len(labels)), "int64"),
            "quality": pa.array(labels, "int32"),
        }
    )


def with_colliding_columns(df):
    """Add each column in COLLIDING_COLUMNS, using the column name as its value."""
    return df.selectExpr("*", *(f"'{name}' AS {name}" for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(result, *replaced_columns):
    assert len(set(result.columns)) == len(result.columns)
    preserved_columns = [
        name for name in COLLIDING_COLUMNS if name not in replaced_columns
    ]
    assert [
        list(row) for row in result.select(*preserved_columns).distinct().collect()
    ] == [preserved_columns]


def write_data_folder(data_dir, **tables):
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
