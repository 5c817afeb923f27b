"""Queries for daily volume profiles, points of control, value areas and VWAP."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import profiles
from tickloom.queries import inputs
from tickloom.queries.features import TAPE_SQL

PRICED_TAPE_SQL = f"SELECT * FROM ({TAPE_SQL}) WHERE price IS NOT NULL AND size > 0"


def daily_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume and minutes traded per day and price level, flagging the point of control."""
    return profiles.daily_volume_profile(inputs.ticks(spark, folder))


DAILY_VOLUME_PROFILE_SQL = f"""
SELECT *, vol / sum(vol) OVER (PARTITION BY symbol, day) AS volume_share,
       row_number() OVER (PARTITION BY symbol, day ORDER BY vol DESC, price) = 1 AS is_poc
FROM (SELECT symbol, day, price, sum(size) AS vol, sum(buy) AS vol_buy, sum(sell) AS vol_sell,
             sum(buy) - sum(sell) AS delta, count(DISTINCT minute) AS minutes_traded
      FROM ({PRICED_TAPE_SQL}) GROUP BY ALL)
"""


def developing_poc(spark: SparkSession, folder: str) -> DataFrame:
    """Return the point of control as of each minute, based on the day's cumulative volume."""
    return profiles.developing_poc(inputs.ticks(spark, folder))


DEVELOPING_POC_SQL = f"""
WITH tape AS ({PRICED_TAPE_SQL}),
so_far AS (
    SELECT m.symbol, m.day, m.minute, price, sum(size) AS vol
    FROM (SELECT DISTINCT symbol, day, minute FROM tape) m
    JOIN tape t ON t.symbol = m.symbol AND t.day = m.day AND t.minute <= m.minute GROUP BY ALL)
SELECT symbol, minute, price AS poc_price, vol AS poc_contracts,
       coalesce(price <> lag(price) OVER (PARTITION BY symbol, day ORDER BY minute), false)
           AS poc_moved
FROM (SELECT * FROM so_far
      QUALIFY row_number() OVER (PARTITION BY symbol, minute ORDER BY vol DESC, price) = 1)
"""


def poc_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Find the first minute on a later day when price revisits each day's point of control."""
    return profiles.poc_revisits(inputs.ticks(spark, folder))


POC_REVISITS_SQL = f"""
SELECT p.symbol, p.day, p.price AS poc_price, p.vol AS poc_contracts,
       min(m.minute) AS revisit_minute, min(m.day) - p.day AS days_until
FROM ({DAILY_VOLUME_PROFILE_SQL}) p
LEFT JOIN (SELECT symbol, day, minute, min(price) AS low, max(price) AS high
           FROM ({PRICED_TAPE_SQL}) GROUP BY ALL) m
       ON m.symbol = p.symbol AND m.day > p.day AND p.price BETWEEN m.low AND m.high
WHERE p.is_poc GROUP BY p.symbol, p.day, p.price, p.vol
"""


def value_area(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price range around the point of control that covers 70% of each day's volume."""
    return profiles.value_area(inputs.ticks(spark, folder))


VALUE_AREA_SQL = f"""
WITH RECURSIVE levels AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, day ORDER BY price) AS i,
           sum(vol) OVER (PARTITION BY symbol, day) AS day_contracts
    FROM ({DAILY_VOLUME_PROFILE_SQL})),
area AS (
    SELECT symbol, day, day_contracts, i AS low, i AS high, vol AS held FROM levels WHERE is_poc
    UNION ALL
    SELECT symbol, day, day_contracts, low - down::INT, high + (NOT down)::INT,
           held + CASE WHEN down THEN below ELSE above END
    FROM (SELECT a.*, b.vol AS below, c.vol AS above,
                 coalesce(b.vol, -1) >= coalesce(c.vol, -1) AS down
          FROM area a
          LEFT JOIN levels b ON b.symbol = a.symbol AND b.day = a.day AND b.i = a.low - 1
          LEFT JOIN levels c ON c.symbol = a.symbol AND c.day = a.day AND c.i = a.high + 1
          WHERE 10 * a.held < 7 * a.day_contracts))
SELECT symbol, day, day_contracts, max(price) FILTER (is_poc) AS poc_price, min(price) AS area_low,
       max(price) AS area_high, count(*) AS area_levels, sum(vol) AS area_contracts
FROM levels
JOIN (SELECT symbol, day, min(low) AS low, max(high) AS high FROM area GROUP BY ALL)
     USING (symbol, day)
WHERE i BETWEEN low AND high GROUP BY ALL
"""


def running_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-minute and running daily volume-weighted average price (VWAP)."""
    return profiles.running_vwap(inputs.ticks(spark, folder))


RUNNING_VWAP_SQL = f"""
SELECT symbol, minute, contracts, paid / contracts AS minute_vwap,
       sum(contracts) OVER so_far AS day_contracts,
       sum(paid) OVER so_far / day_contracts AS day_vwap
FROM (SELECT symbol, day, minute, sum(size) AS contracts, sum(price * size) AS paid
      FROM ({PRICED_TAPE_SQL}) GROUP BY ALL)
WINDOW so_far AS (PARTITION BY symbol, day ORDER BY minute)
"""
