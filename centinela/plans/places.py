"""Jobs: address texts, geocoding from the address register, usual providers, address sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from centinela.operators import enrich
from centinela.plans.duck import norm_text, uniform
from centinela.sources.tables import load

DRAWS = 1000
SEED = 42


def compose_addresses(spark: SparkSession, root: str) -> DataFrame:
    return enrich.compose_addresses(load(spark, root, "addresses"))


def split_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Locality and department recovered from composed register addresses and report addresses."""
    composed = enrich.compose_addresses(load(spark, root, "addresses")).select(
        F.col("direccion_completa").alias("texto"))
    reported = load(spark, root, "notif_store").select(F.col("direccion").alias("texto"))
    return enrich.split_address_text(composed.unionByName(reported))


def geocode_notifications(spark: SparkSession, root: str) -> DataFrame:
    return enrich.geocode(load(spark, root, "notif_store"), load(spark, root, "addresses"))


def usual_provider_lookup(spark: SparkSession, root: str) -> DataFrame:
    return enrich.usual_provider(load(spark, root, "addresses"), load(spark, root, "notif_store"))


def sample_addresses_with_replacement(spark: SparkSession, root: str) -> DataFrame:
    return enrich.sample_with_replacement(load(spark, root, "addresses"), DRAWS, SEED)


_DOOR = "coalesce(CAST(CAST(floor(num_puerta) AS BIGINT) AS VARCHAR), 'S/N')"
_STREET = f"(trim(nombre_via) || ' ' || {_DOOR} || coalesce(trim(letra_puerta), ''))"
_FULL = f"({_STREET} || ', ' || trim(localidad) || ', ' || trim(departamento))"

COMPOSE_ADDRESSES_SQL = f"SELECT *, {_FULL} AS direccion_completa FROM addresses"

SPLIT_ADDRESSES_SQL = f"""WITH t AS (SELECT {_FULL} AS texto FROM addresses UNION ALL SELECT direccion FROM notif_store),
    s AS (SELECT texto, string_split(texto, ', ') AS parts FROM t)
SELECT texto, CASE WHEN len(parts) >= 2 THEN parts[-2] END AS localidad,
       CASE WHEN len(parts) >= 2 THEN parts[-1] END AS departamento FROM s"""

GEOCODE_NOTIFICATIONS_SQL = f"""WITH reg AS (
        SELECT {norm_text(_STREET)} AS a, {norm_text('localidad')} AS l, {norm_text('departamento')} AS d,
               latitud, longitud FROM addresses WHERE latitud IS NOT NULL AND longitud IS NOT NULL),
    ba AS (SELECT a, l, d, avg(latitud) AS lat, avg(longitud) AS lon FROM reg GROUP BY ALL),
    bl AS (SELECT l, d, avg(latitud) AS lat, avg(longitud) AS lon FROM reg GROUP BY ALL),
    bd AS (SELECT d, avg(latitud) AS lat, avg(longitud) AS lon FROM reg GROUP BY ALL),
    n AS (SELECT DISTINCT notification_id, {norm_text('direccion')} AS a, {norm_text('localidad')} AS l,
                 {norm_text('departamento')} AS d FROM notif_store)
SELECT n.notification_id,
       CASE WHEN ba.a IS NOT NULL THEN ba.lat WHEN bl.l IS NOT NULL THEN bl.lat ELSE bd.lat END AS lat,
       CASE WHEN ba.a IS NOT NULL THEN ba.lon WHEN bl.l IS NOT NULL THEN bl.lon ELSE bd.lon END AS lon,
       CASE WHEN ba.a IS NOT NULL THEN 'address' WHEN bl.l IS NOT NULL THEN 'locality'
            WHEN bd.d IS NOT NULL THEN 'department' END AS nivel
FROM n LEFT JOIN ba ON ba.a = n.a AND ba.l = n.l AND ba.d = n.d
       LEFT JOIN bl ON bl.l = n.l AND bl.d = n.d
       LEFT JOIN bd ON bd.d = n.d"""

USUAL_PROVIDER_LOOKUP_SQL = f"""WITH n AS (SELECT DISTINCT notification_id, prestador, {norm_text('localidad')} AS l,
                             {norm_text('departamento')} AS d FROM notif_store WHERE prestador IS NOT NULL),
    cl AS (SELECT l, d, prestador, row_number() OVER (PARTITION BY l, d ORDER BY count(*) DESC, prestador) AS r
           FROM n GROUP BY l, d, prestador),
    cd AS (SELECT d, prestador, row_number() OVER (PARTITION BY d ORDER BY count(*) DESC, prestador) AS r
           FROM n GROUP BY d, prestador)
SELECT a.nombre_via, a.num_puerta, a.letra_puerta, a.localidad, a.departamento, a.latitud, a.longitud,
       coalesce(cl.prestador, cd.prestador, 'N/A') AS prestador
FROM addresses a
LEFT JOIN cl ON cl.r = 1 AND cl.l IS NOT DISTINCT FROM {norm_text('a.localidad')}
            AND cl.d IS NOT DISTINCT FROM {norm_text('a.departamento')}
LEFT JOIN cd ON cd.r = 1 AND cd.d IS NOT DISTINCT FROM {norm_text('a.departamento')}"""

_COLS = "nombre_via, num_puerta, letra_puerta, localidad, departamento, latitud, longitud"

SAMPLE_ADDRESSES_WITH_REPLACEMENT_SQL = f"""WITH r AS (
        SELECT {_COLS}, row_number() OVER (ORDER BY {', '.join(c + ' NULLS FIRST' for c in _COLS.split(', '))}) - 1 AS i
        FROM addresses),
    m AS (SELECT count(*) AS m FROM addresses),
    d AS (SELECT CAST(range AS INTEGER) AS draw, CAST(floor({uniform(SEED, 'range')} * m) AS BIGINT) AS i
          FROM range({DRAWS}), m)
SELECT d.draw, {', '.join('r.' + c for c in _COLS.split(', '))} FROM d JOIN r USING (i)"""
