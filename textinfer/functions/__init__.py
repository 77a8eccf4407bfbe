"""Row-level Spark SQL expression builders. All expressions are evaluated in the JVM.

Each function takes a Spark SQL string (a column name or another expression) and returns a Spark
SQL string, so functions can be composed and used in ``selectExpr``, ``F.expr`` or ``spark.sql``::

    tweets.selectExpr("tweet_id", f"{split_clitics(fold_punctuation('text'))} AS text")

Spark parses the whole expression in a single call, regardless of its size. To apply a function to
a ``Column`` instead, use ``sql.apply_to_column``.
"""
