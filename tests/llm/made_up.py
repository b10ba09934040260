"""Small edge-case tables for tests. All texts, URLs and vectors are synthetic."""

import random
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
# The operators' output and intermediate column names, plus one name that needs escaping.
CONFLICTING_COLUMNS = "count size key passages spans kept score rank ids n_words n_copies host a.`b".split()


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Convert tuples to an Arrow table with the named table's schema, padding with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, table_name: str, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(output_dir, **tables) -> str:
    """Write every table as Parquet with conflicting columns added. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        table = make_arrow_table(name, tables.get(name, []))
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            rows = table.take(np.arange(part, len(table), 3))
            pq.write_table(rows, output_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(output_dir)


def random_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = "ka lo mi Né su ta ré vo Zu ñi 語".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return an edited copy of `words`. Each edit replaces a word with zero to two random words."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = random_words(rng, rng.randint(0, 2))
    return words


def edge_case_documents() -> list[tuple]:
    rng = random.Random(3)
    passage = random_words(rng, 60)
    original = random_words(rng, 300)
    long_doc = random_words(rng, 70_000)
    edit_chain = [random_words(rng, 200)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    word_lists = [
        *(random_words(rng, rng.randint(1, 200)) for _ in range(60)),
        *(
            random_words(rng, 90) + passage + random_words(rng, rng.randint(0, 50))
            for _ in range(30)
        ),
        *(
            apply_random_edits(rng, original, n_edits)
            for n_edits in [0, 0, 0, 1, 2, 3, 5, 8, 13] * 2
        ),
        *edit_chain,
        *(passage[:length] for length in (1, 2, 2, 3, 12, 13, 14)),
        long_doc,
        long_doc[1000:3100] + long_doc[66_000:66_100],
        random_words(rng, 50) * 3,
        passage * 2,
        ["spam"] * 2000,
        ["spam"] * 30,
    ]
    texts = [" ".join(words) for words in word_lists]
    texts += [
        None,
        None,
        "",
        "",
        " \t\n",
        "x" * 3000,
        "y" * 200,
        "z" * 201,
        "\0 a\0 \U0001f600",
    ]
    texts += ["\n\t ".join(original), " ".join(original).upper(), "\xa0".join(passage)]
    texts += ["A b", "a B"]
    texts += [
        "one line\n\none line\n \n \none line \none line\r\n# $1 <&> a\x1cb c\vd\fe"
    ]
    doc_ids = rng.sample(
        [-(2**62), -7, *range(len(texts) - 4), 2**40, 2**62], len(texts)
    )
    sources = ["web", "web", "web", "Books", "é", "code", "", None]
    rows = [
        (doc_id, text, None, rng.choice(sources), len(text or ""))
        for doc_id, text in zip(doc_ids, texts)
    ]
    duplicate_id_rows = [
        rows[0],
        rows[0],
        rows[95],
        (rows[1][0], "ø another text"),
        (rows[2][0], None),
    ]
    return [
        *rows,
        *duplicate_id_rows,
        (None, texts[3]),
        (None, None),
        (900, "", "en", "wordless"),
    ]


def edge_case_pages() -> list[tuple]:
    urls = [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "http://net",
            "http://net/",
            "http://internet/",
        ),
        *(
            "HTTP://A.Example.NET/en/x?y#z",
            "http://example.net/EN/",
            "http://example.net/en",
        ),
        *(
            "http://notexample.net/en/",
            "http://example.com?next=http://example.com/de/",
        ),
        *(
            "http://example.com#/de/",
            "http://u@É.example.com/de/ü",
            "http://example.com:80/de/",
        ),
        *("ftp://.org/fr/", "http://org./fr/", "a://b://c.net/", "http://a\n.net/\n"),
        "http://" + "a." * 3000 + "org/fr/" + "b" * 100_000,
    ]
    pages = [None, "", "<p>Short", "<div>" * 20_000 + "deep", "<p>" + "long " * 200_000]
    return [(page_id, url, pages[page_id % 5]) for page_id, url in enumerate(urls)]


def edge_case_embeddings() -> list[tuple]:
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(260, 8)) * rng.uniform(0.5, 2, (260, 1))).tolist()
    vectors[30:70] = [vectors[0]] * 40
    degenerate_vectors = [
        None,
        [],
        [0.0] * 8,
        [nan] * 8,
        [1.0] * 7 + [None],
        [inf] + [1.0] * 7,
    ]
    vectors[100:220:20] = vectors[101:221:20] = degenerate_vectors
    vectors[219:222] = [[1.0, 2.0], [-1.0, 0.5], [3e38, 3e38]]
    return [
        *enumerate(vectors),
        (1, vectors[1]),
        (2, vectors[3]),
        (None, vectors[4]),
        (-20, [1.0]),
    ]
