"""SQL text fragments (DuckDB dialect) shared by the reference queries."""


def clean_id(col: str) -> str:
    stripped = f"regexp_replace({col}, '[\\s.\\-]', '', 'g')"
    return f"(CASE WHEN regexp_full_match({stripped}, '[0-9]{{1,18}}') THEN CAST({stripped} AS BIGINT) END)"


def ymd(col: str) -> str:
    t = f"trim({col})"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)")


def epi_wednesday(d: str) -> str:
    return f"({d} + CAST(3 - dayofweek({d}) AS INTEGER))"


def epi_year(d: str) -> str:
    return f"CAST(year({epi_wednesday(d)}) AS INTEGER)"


def epi_week(d: str) -> str:
    return f"CAST((dayofyear({epi_wednesday(d)}) - 1) // 7 + 1 AS INTEGER)"


def norm_text(col: str) -> str:
    return f"regexp_replace(translate(lower(trim({col})), 'áéíóú', 'aeiou'), ' {{2,}}', ' ', 'g')"


def plain_text(col: str) -> str:
    return f"nullif(translate(lower(trim(regexp_replace({col}, '\\s+', ' ', 'g'))), 'áéíóúüñ', 'aeiouun'), '')"


def uniform(seed: int, key: str) -> str:
    return f"(CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 16)) AS UBIGINT)::DOUBLE / 18446744073709551616.0)"


def hash64(seed: int, key: str) -> str:
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 16)) AS UBIGINT)"


DISEASE_LIST = "('Dengue', 'Leptospirosis', 'Meningitis Viral', 'Meningitis Bacteriana')"
OPEN_LIST = "('notificado', 'seguimiento')"


def is_nan(col: str) -> str:
    """NaN test that survives DuckDB folding isnan() from Parquet statistics that omit NaN."""
    return f"(lower(CAST({col} AS VARCHAR)) = 'nan')"
