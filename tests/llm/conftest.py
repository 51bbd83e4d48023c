import re

import pytest

# Invented rows with what real tables hold too: nulls, empty and blank texts, repeated rows and other columns.
SENTENCE = ("the quick brown fox jumps over the lazy dog while seven small birds sing near an old stone bridge "
            "and nobody counts how many leaves fall into the slow green river below it today").split()
ODD_ROWS = [(900, None), (901, ""), (902, " \n\t\n "), (903, "word"), (904, "two words"), (None, "no id here at all"),
            (905, " ".join(SENTENCE) + " again"), (905, " ".join(SENTENCE) + " again"), (906, "ünï çödé " * 30),
            (907, "long " * 30_000)]


@pytest.fixture(scope="session")
def table(spark):
    def make(rows):
        return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows],
                                     "doc_id long, text string, key string, starts string, n int")
    return make


@pytest.fixture(scope="session")
def odd(table):
    return table(ODD_ROWS)


def words(text, lower=False):
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text) if lower else text)
