"""Reference SQL for queries whose result plain SQL can state.

Each constant computes, over the project's tables registered as views under
their own names, the same rows as the plan function mapped to it in
``QUERIES``; the tests run both and compare.
"""

from __future__ import annotations

from tastemap.plans import listings as PL
from tastemap.plans import sentiment as PS

LABEL_COUNTS_SQL = """
SELECT labels, count(*)::BIGINT AS n
FROM scored_reviews WHERE labels IS NOT NULL GROUP BY labels
"""

RATING_LABEL_CROSSTAB_SQL = """
SELECT rating, labels, count(*)::BIGINT AS n
FROM scored_reviews WHERE rating IS NOT NULL AND labels IS NOT NULL GROUP BY rating, labels
"""

SCORE_RANGE_SQL = """
SELECT min(scores) AS min_score, max(scores) AS max_score,
       (min(scores) - 0.5) * 2 AS min_adj, (max(scores) - 0.5) * 2 AS max_adj
FROM scored_reviews
"""

DISTINCT_BUSINESS_COUNT_SQL = """
SELECT count(DISTINCT id)::BIGINT AS n_businesses FROM scored_reviews
"""

SIGNED_SENTIMENT_SQL = """
SELECT batch, row_index, id, labels, scores,
       CASE WHEN labels IS NOT NULL AND scores IS NOT NULL THEN (scores - 0.5) * 2 END AS scores_adj,
       CASE WHEN labels IS NOT NULL AND scores IS NOT NULL THEN
            CASE WHEN labels = 'LABEL_1' THEN (scores - 0.5) * 2 ELSE -((scores - 0.5) * 2) END + 0.0
       END AS scores_final,
       CASE WHEN labels IS NOT NULL AND scores IS NOT NULL THEN
            CASE WHEN labels = 'LABEL_1' THEN 'Positive' ELSE 'Negative' END
       END AS labels_final
FROM scored_reviews
"""

BUSINESS_SENTIMENT_SQL = """
WITH s AS (
  SELECT id, CASE WHEN labels = 'LABEL_1' THEN (scores - 0.5) * 2 ELSE -((scores - 0.5) * 2) END AS f
  FROM scored_reviews WHERE labels IS NOT NULL AND scores IS NOT NULL)
SELECT id, avg(f) AS nlp_avg_score, count(f)::BIGINT AS n_scored FROM s GROUP BY id
"""

SCORE_STATS_BY_LABEL_SQL = """
WITH s AS (
  SELECT CASE WHEN labels = 'LABEL_1' THEN 'Positive' ELSE 'Negative' END AS labels_final,
         CASE WHEN labels = 'LABEL_1' THEN (scores - 0.5) * 2 ELSE -((scores - 0.5) * 2) END AS f
  FROM scored_reviews WHERE labels IS NOT NULL AND scores IS NOT NULL)
SELECT labels_final, avg(f) AS mean, median(f) AS median, min(f) AS min, max(f) AS max
FROM s GROUP BY labels_final
"""

REVIEWS_WITH_POSITIVE_LABEL_SQL = """
SELECT batch, row_index, id, rating, scores FROM scored_reviews WHERE labels = 'LABEL_1'
"""

LONG_TEXT_AUDIT_SQL = """
SELECT batch, row_index, length(clean_text)::INTEGER AS n_chars
FROM scored_reviews WHERE length(clean_text) > 512
"""

PENDING_ZIPS_SQL = """
SELECT zip, borough, neighborhood, population, status FROM zip_ledger WHERE status IS NULL
"""

DROP_CORRUPT_IDS_SQL = """
SELECT id, url FROM stored_listings WHERE id IS NOT NULL AND id <> '#NAME?'
"""

CAST_LISTING_TYPES_SQL = """
WITH d AS (
  SELECT *,
    TRY_CAST(trim(review_count) AS DOUBLE) AS rc_d,
    TRY_CAST(trim(api_search_zip) AS DOUBLE) AS z_d,
    TRY_CAST(trim(api_search_offset) AS DOUBLE) AS o_d,
    TRY_CAST(trim(rating) AS DOUBLE) AS r_d,
    TRY_CAST(trim(latitude) AS DOUBLE) AS la_d,
    TRY_CAST(trim(longitude) AS DOUBLE) AS lo_d
  FROM stored_listings)
SELECT id, alias, name, image_url, url,
  CASE WHEN isfinite(rc_d) AND rc_d = floor(rc_d) AND rc_d BETWEEN -2147483648 AND 2147483647
       THEN rc_d::INTEGER END AS review_count,
  categories1, categories2, categories3,
  CASE WHEN isfinite(r_d) THEN r_d END AS rating,
  CASE WHEN isfinite(la_d) THEN la_d END AS latitude,
  CASE WHEN isfinite(lo_d) THEN lo_d END AS longitude,
  price, transactions1, transactions2, transactions3, address1, address2, address3, city, zip_code,
  CASE WHEN isfinite(z_d) AND z_d = floor(z_d) AND z_d BETWEEN -2147483648 AND 2147483647
       THEN z_d::INTEGER END AS api_search_zip,
  CASE WHEN isfinite(o_d) AND o_d = floor(o_d) AND o_d BETWEEN -2147483648 AND 2147483647
       THEN o_d::INTEGER END AS api_search_offset
FROM d
"""

REFERENCE_SQL = {
    "label_counts": LABEL_COUNTS_SQL,
    "rating_label_crosstab": RATING_LABEL_CROSSTAB_SQL,
    "score_range": SCORE_RANGE_SQL,
    "distinct_business_count": DISTINCT_BUSINESS_COUNT_SQL,
    "signed_sentiment": SIGNED_SENTIMENT_SQL,
    "business_sentiment": BUSINESS_SENTIMENT_SQL,
    "score_stats_by_label": SCORE_STATS_BY_LABEL_SQL,
    "reviews_with_label": REVIEWS_WITH_POSITIVE_LABEL_SQL,
    "long_text_audit": LONG_TEXT_AUDIT_SQL,
    "pending_zips": PENDING_ZIPS_SQL,
    "drop_corrupt_ids": DROP_CORRUPT_IDS_SQL,
    "cast_listing_types": CAST_LISTING_TYPES_SQL,
}

QUERIES = {
    "label_counts": PS.label_counts,
    "rating_label_crosstab": PS.rating_label_crosstab,
    "score_range": PS.score_range,
    "distinct_business_count": PS.distinct_business_count,
    "signed_sentiment": PS.signed_sentiment,
    "business_sentiment": PS.business_sentiment,
    "score_stats_by_label": PS.score_stats_by_label,
    "reviews_with_label": PS.reviews_with_label,
    "long_text_audit": PS.long_text_audit,
    "pending_zips": PL.pending_zips,
    "drop_corrupt_ids": PL.drop_corrupt_ids,
    "cast_listing_types": PL.cast_listing_types,
}
