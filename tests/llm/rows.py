"""Made-up rows that every corpus operator has to cope with."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string"


def odd_documents(spark):
    """Null and empty texts, a null source and language, repeated rows, a very long
    text, and a column whose name an operator also uses."""
    rows = [(1, None, None, None, None, "x"), (2, "", "en", "a", 0, None),
            (3, " \n\t ", "en", "a", 4, None), (4, "One two three.", "en", "b", 14, None),
            (4, "One two three.", "en", "b", 14, None), (5, "One two three.", None, None, 14, None),
            (6, "word and more " * 20_000, "en", "b", None, None), (7, "!!! 123 ß\U0001f600", "de", "b", 9, None)]
    return spark.createDataFrame(rows, SCHEMA)


def written(frame, folder):
    """``frame`` as the ``documents`` table of a tables folder."""
    frame.write.parquet(f"{folder}/documents.parquet")
    return folder
