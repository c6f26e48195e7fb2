"""Shared fragments of the DuckDB reference queries kept beside each operator.

The fragments restate the operators' definitions in plain SQL over views
named after the tables, so tests can compare each Spark plan with an
independent evaluation.
"""

from dinerank.functions.ids import duckdb_java_hash

# Restaurant test: a whole category, lower-cased, is 'food' or 'restaurants'.
IS_RESTAURANT = "coalesce(len(list_filter(categories, lambda c: lower(c) IN ('food', 'restaurants'))) > 0, false)"
# Regional test: the state is exactly NJ, NY or CT.
IS_REGIONAL = "coalesce(state IN ('NJ', 'NY', 'CT'), false)"
# Review periods by the first four characters of the date text.
IS_HISTORY = "coalesce(length(date) >= 4 AND substr(date, 1, 4) NOT IN ('2016', '2017'), false)"
IS_HOLDOUT = "coalesce(substr(date, 1, 4) IN ('2016', '2017'), false)"

RESTAURANTS = f"SELECT * FROM businesses WHERE {IS_RESTAURANT}"

ENRICHED = f"""
SELECT DISTINCT r.review_id, r.user_id, r.business_id, r.stars, r.date, r.text,
       r.useful, r.funny, r.cool, r.type, b.name, b.state
FROM reviews r
JOIN (SELECT DISTINCT business_id, name, state FROM businesses WHERE {IS_RESTAURANT}) b
  ON r.business_id = b.business_id
"""

RATINGS = f"""
SELECT CAST(({duckdb_java_hash('review_id')}) % 10 AS INT) AS bucket,
       {duckdb_java_hash('user_id')} AS "user",
       {duckdb_java_hash('business_id')} AS item,
       CAST(stars AS DOUBLE) AS rating
FROM ({ENRICHED}) e
WHERE user_id IS NOT NULL AND review_id IS NOT NULL AND stars IS NOT NULL
"""

HISTORY_RATINGS = f"""
SELECT CAST(({duckdb_java_hash('review_id')}) % 10 AS INT) AS bucket,
       {duckdb_java_hash('user_id')} AS "user",
       {duckdb_java_hash('business_id')} AS item,
       CAST(stars AS DOUBLE) AS rating
FROM ({ENRICHED}) e
WHERE user_id IS NOT NULL AND review_id IS NOT NULL AND stars IS NOT NULL AND {IS_HISTORY}
"""

SPLIT_RATINGS = f"""
SELECT bucket, "user", item, rating,
       CASE WHEN bucket < 6 THEN 'train' WHEN bucket < 8 THEN 'validation' ELSE 'test' END AS split
FROM ({RATINGS}) r
"""

RETURNING_USERS = f"""
SELECT DISTINCT user_id FROM ({ENRICHED}) h
WHERE user_id IS NOT NULL AND {IS_REGIONAL} AND {IS_HISTORY}
  AND user_id IN (SELECT user_id FROM ({ENRICHED}) o
                  WHERE user_id IS NOT NULL AND {IS_REGIONAL} AND {IS_HOLDOUT})
"""

COHORT = f"SELECT user_id, {duckdb_java_hash('user_id')} AS \"user\" FROM ({RETURNING_USERS}) u"

REGIONAL_ITEMS = f"""
SELECT DISTINCT {duckdb_java_hash('business_id')} AS item
FROM businesses WHERE {IS_RESTAURANT} AND {IS_REGIONAL}
"""

USER_HISTORY = f"""
SELECT DISTINCT h."user", h.item FROM ({HISTORY_RATINGS}) h
WHERE h."user" IN (SELECT "user" FROM ({COHORT}) c)
"""

HOLDOUT_ACTUALS = f"""
SELECT "user", item, arg_max(stars, (date, review_id, stars)) AS actual
FROM (SELECT {duckdb_java_hash('user_id')} AS "user", {duckdb_java_hash('business_id')} AS item,
             stars, date, review_id
      FROM ({ENRICHED}) e
      WHERE user_id IS NOT NULL AND stars IS NOT NULL AND {IS_REGIONAL} AND {IS_HOLDOUT}) x
GROUP BY "user", item
"""

ITEM_DICTIONARY = f"""
WITH r AS (SELECT {duckdb_java_hash('business_id')} AS item, business_id, name
           FROM businesses WHERE {IS_RESTAURANT}),
     m AS (SELECT item, min(business_id) AS business_id FROM r GROUP BY item)
SELECT DISTINCT m.item, m.business_id, r.name
FROM m JOIN r ON r.item = m.item AND r.business_id = m.business_id
"""


def _json_field(field: str, spark_type: str, line: str = "line") -> str:
    """DuckDB text extracting one typed field of a JSON-object line, null on a type mismatch."""
    t = f"json_type({line}, '$.{field}')"
    if spark_type == "string":
        value = f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({line}, '$.{field}') END"
    elif spark_type == "text":
        value = f"CASE WHEN {t} IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract_string({line}, '$.{field}') END"
    elif spark_type == "double":
        value = f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract({line}, '$.{field}') AS DOUBLE) END"
    elif spark_type == "bigint":
        value = f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract({line}, '$.{field}') AS BIGINT) END"
    elif spark_type == "array<string>":
        value = f"CASE WHEN {t} = 'ARRAY' THEN CAST(json_extract({line}, '$.{field}') AS VARCHAR[]) END"
    else:
        raise ValueError(spark_type)
    return f"CASE WHEN json_valid({line}) THEN {value} END AS {field}"


def json_fields(columns: list[tuple[str, str]], line: str = "line") -> str:
    return ",\n       ".join(_json_field(name, t, line) for name, t in columns)


BUSINESS_FIELDS = [
    ("business_id", "string"), ("name", "string"), ("neighborhood", "string"), ("address", "string"),
    ("city", "string"), ("state", "string"), ("postal_code", "string"), ("latitude", "double"),
    ("longitude", "double"), ("stars", "double"), ("review_count", "bigint"), ("is_open", "bigint"),
    ("attributes", "array<string>"), ("categories", "array<string>"), ("hours", "array<string>"),
    ("type", "string"),
]
# Numbers in these text columns become text.
REVIEW_FIELDS = [
    ("review_id", "text"), ("user_id", "text"), ("business_id", "text"), ("stars", "double"),
    ("date", "text"), ("text", "text"), ("useful", "bigint"), ("funny", "bigint"), ("cool", "bigint"),
    ("type", "text"),
]
IS_OBJECT_LINE = "(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)"

# Reason a feed line is rejected, or null (the same rules as the Spark validation).
FEED_REASON = f"""CASE
  WHEN NOT coalesce({IS_OBJECT_LINE}, false) THEN 'malformed'
  WHEN coalesce(json_type(line, '$.review_id'), '') <> 'VARCHAR'
    OR coalesce(json_type(line, '$.user_id'), '') <> 'VARCHAR'
    OR coalesce(json_type(line, '$.business_id'), '') <> 'VARCHAR' THEN 'missing_id'
  WHEN coalesce(json_type(line, '$.stars'), '') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    OR NOT coalesce(TRY_CAST(json_extract(line, '$.stars') AS DOUBLE) BETWEEN 1 AND 5, false) THEN 'bad_stars'
END"""

DECODED_FEED = f"""
SELECT feed_seq, arrived_at, line, ({FEED_REASON}) AS reason
FROM review_feed
"""

LATEST_FEED_REVIEWS = f"""
SELECT {json_fields(REVIEW_FIELDS)}, CAST(arrived_at AS TIMESTAMP) AS arrived_at, feed_seq
FROM (SELECT *, row_number() OVER (PARTITION BY json_extract_string(line, '$.review_id')
                                   ORDER BY arrived_at DESC, feed_seq DESC) AS rn
      FROM ({DECODED_FEED}) d WHERE reason IS NULL) w
WHERE rn = 1
"""
