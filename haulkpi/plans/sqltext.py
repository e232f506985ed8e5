"""Helpers that write the reference SQL text (DuckDB dialect)."""


def r(expr: str, scale: int = 2) -> str:
    """Half-away-from-zero rounding on the decimal form of a double, as a DOUBLE."""
    return f"CAST(ROUND(CAST(({expr}) AS DECIMAL(38,10)), {scale}) AS DOUBLE)"


def d2(expr: str) -> str:
    """Round to 2 decimals and type as DECIMAL(18,2)."""
    return f"CAST(ROUND(CAST(({expr}) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))"


def ym(col: str) -> str:
    """Year and month columns of a timestamp, typed INT."""
    return f"CAST(year({col}) AS INT) AS year, CAST(month({col}) AS INT) AS month"
