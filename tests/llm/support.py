"""Small test corpora and helpers. All texts are synthetic."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sql_files import load_sql

# Column names that the operators use internally.
CLASHING_NAMES = """
    id key row place position size digest copies block anchor weight run stretch address parcel asker node host path
    rule verdict score rank vector terms family item shingle document _slice _place tile leaf shelf share clan reach
""".split()

# Dutch, Italian, Polish and Russian, none of which appear in the generated documents.
FOREIGN_TEXTS = [
    """De gemeenteraad heeft gisteren besloten dat de oude brug over de rivier volgend jaar wordt vervangen. Volgens de
    wethouder is het onderhoud te duur geworden en kunnen zware vrachtwagens er niet meer veilig overheen rijden.""",
    """Il consiglio comunale ha deciso ieri che il vecchio ponte sul fiume sarà sostituito l'anno prossimo. Secondo
    l'assessore la manutenzione è diventata troppo costosa e i camion non possono più attraversarlo in sicurezza.""",
    """Rada miasta zdecydowała wczoraj, że stary most na rzece zostanie wymieniony w przyszłym roku. Według burmistrza
    jego utrzymanie stało się zbyt drogie, a ciężkie samochody nie mogą już bezpiecznie po nim jeździć.""",
    "Быстрая бурая лиса прыгает через собаку",
]

# Invalid rows that every vector operator must ignore.
UNUSABLE_VECTORS = [
    (900, None),
    (901, [1, None]),
    (902, [np.nan, 1]),
    (903, [1, -np.inf]),
    (None, [9, 9]),
]


def table(spark, ddl: str, rows):
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark, texts):
    """Create a documents DataFrame from a list of texts (IDs start at 0) or of (id, text) tuples."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, "doc_id bigint, text string", rows)


def embeddings(spark, vectors):
    """Create an embeddings DataFrame from a matrix (IDs start at 0) or a list of (id, vector) tuples."""
    rows = (
        list(enumerate(vectors.tolist()))
        if isinstance(vectors, np.ndarray)
        else vectors
    )
    return table(spark, "vec_id bigint, embedding array<double>", rows)


def load_embeddings(data_dir: str) -> tuple[np.ndarray, list]:
    """Load the generated embeddings as a matrix of doubles indexed by ID, along with their labels."""
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    assert rows["vec_id"].to_pylist() == list(range(len(rows)))
    return np.array(rows["embedding"].to_pylist()), rows["label"].to_pylist()


def reference_kmeans(
    points: np.ndarray, centroids: np.ndarray, iterations: int
) -> tuple[list, list, list]:
    """Run naive k-means with floored means; return the final centroids, assignments and squared distances."""
    exact_dtype = object if np.abs(points).max() > 10**6 else np.int64
    points = points.astype(exact_dtype)
    centroids = centroids.astype(exact_dtype)
    for iterations_left in range(iterations, -1, -1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = distances.argmin(axis=1)
        for cluster in set(assignments) if iterations_left else ():
            centroids[cluster] = points[assignments == cluster].sum(axis=0) // int(
                (assignments == cluster).sum()
            )
    return centroids.tolist(), assignments.tolist(), distances.min(axis=1).tolist()


def with_clashing_columns(rows, *output_columns: str):
    """Add columns whose names collide with an operator's internal columns and its `output_columns`."""
    names = [
        name for name in (*CLASHING_NAMES, *output_columns) if name not in rows.columns
    ]
    return rows.selectExpr(
        "*", *(f"'clash' AS {name}" for name in dict.fromkeys(names)), "1 AS `odd.name`"
    )


def random_words(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def run_reference_sql(data_dir: str, query_name: str, **views: pa.Table) -> list[dict]:
    connection = duckdb.connect()
    for source in ("documents", "embeddings", "pages"):
        connection.read_parquet(f"{data_dir}/{source}.parquet").create_view(source)
    for view, rows in views.items():
        connection.register(view, rows)
    return connection.sql(load_sql("llm", query_name)).to_arrow_table().to_pylist()
