"""Small documents made up for the tests, with odd rows among them."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, node string"


def words(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 6))) for _ in range(count))


def documents(spark: SparkSession) -> DataFrame:
    """Copies, near copies, a shared passage, repeats, nulls, and columns whose names operators use too."""
    shared, long = words(1, 60), words(2, 6000)
    texts = [words(10 + i, 20 + 9 * i) for i in range(12)]
    near = words(50, 200).split()
    copies = [" ".join(near[:i * 12] + ["changed"] + near[i * 12 + 1:]) for i in range(8)]
    texts += copies + [copies[0], copies[0].upper(), f"{words(3, 30)} {shared} {words(4, 30)}",
                       f"{shared}\n{words(5, 50)}", f"{words(6, 5)} " + "again and " * 80, long,
                       None, "", " \t\n", "one", "ONE", "two words", "    café #$%"]
    rows = [(i, t, "en", f"s{i % 4}" if i % 7 else None, 0, 0.5, "x") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[4], None, None, None, None, None), (5, texts[6], "en", "s1", 0, 0.5, "x")]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
