"""SQL fragments shared by the DuckDB statements that restate the jobs' results.

Each job module keeps, beside its Spark code, a SQL constant that states the
same result over the tables registered as views; the tests run both and compare.
"""

# Space-trimmed balance text read as exact money, NULL when not a plain or scientific decimal.
MONEY = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim({c}) AS DECIMAL(38,6)) END"
)


def money(col: str) -> str:
    return MONEY.format(c=col)


# The loan-book scope rule in force on each row's own reporting date.
IN_SCOPE = (
    "COALESCE((mis_date_d < DATE '2021-01-01' AND (sector_id BETWEEN 1000 AND 1013 "
    "OR (sector_id = 1014 AND t24_loan_code = 'CARD-UNSEC'))) "
    "OR (mis_date_d >= DATE '2021-01-01' AND sector_id BETWEEN 1000 AND 1999), FALSE)"
)
