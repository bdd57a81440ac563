"""Reference SQL (DuckDB dialect) stating what several table-level jobs return.

Each statement reads the review store's tables as views under their own names. Tests run
the statement and the Spark job over the same tables and compare the rows.
"""

from __future__ import annotations

SENTIMENT_OVERALL_SQL = """
SELECT count(*)::BIGINT AS total,
       count_if(sentiment_label = 'positive')::BIGINT AS positive,
       count_if(sentiment_label = 'negative')::BIGINT AS negative,
       count_if(sentiment_label = 'neutral')::BIGINT AS neutral,
       round_even(100.0 * count_if(sentiment_label = 'positive') / count(*), 2) AS positive_percent,
       round_even(100.0 * count_if(sentiment_label = 'negative') / count(*), 2) AS negative_percent,
       round_even(100.0 * count_if(sentiment_label = 'neutral') / count(*), 2) AS neutral_percent,
       round_even(avg(sentiment_score), 4) AS avg_score,
       round_even(stddev_samp(sentiment_score), 4) AS std_score,
       round_even(coalesce(avg(sentiment_score) FILTER (WHERE sentiment_label = 'positive'), 0.0), 4) AS avg_positive_score,
       round_even(coalesce(avg(sentiment_score) FILTER (WHERE sentiment_label = 'negative'), 0.0), 4) AS avg_negative_score,
       0.5 AS threshold
FROM stored_reviews
"""

SENTIMENT_BY_RATING_SQL = """
SELECT rating, count(*)::BIGINT AS total,
       count_if(sentiment_label = 'positive')::BIGINT AS positive,
       count_if(sentiment_label = 'negative')::BIGINT AS negative,
       count_if(sentiment_label = 'neutral')::BIGINT AS neutral,
       100.0 * count_if(sentiment_label = 'positive') / count(*) AS positive_percent,
       100.0 * count_if(sentiment_label = 'negative') / count(*) AS negative_percent,
       avg(sentiment_score) AS avg_score, stddev_samp(sentiment_score) AS std_score
FROM stored_reviews WHERE rating IS NOT NULL GROUP BY rating
"""

SENTIMENT_BY_BANK_RATING_SQL = """
SELECT b.bank_name, r.rating, count(*)::BIGINT AS total,
       count_if(sentiment_label = 'positive')::BIGINT AS positive,
       count_if(sentiment_label = 'negative')::BIGINT AS negative,
       count_if(sentiment_label = 'neutral')::BIGINT AS neutral,
       100.0 * count_if(sentiment_label = 'positive') / count(*) AS positive_percent,
       100.0 * count_if(sentiment_label = 'negative') / count(*) AS negative_percent,
       avg(sentiment_score) AS avg_score
FROM stored_reviews r JOIN stored_banks b USING (bank_id)
WHERE r.rating IS NOT NULL GROUP BY b.bank_name, r.rating
"""

SENTIMENT_SUMMARY_SQL = """
WITH r AS (SELECT r.*, b.bank_name FROM stored_reviews r LEFT JOIN stored_banks b USING (bank_id))
SELECT 'overall' AS scope, 'all' AS category, count(*)::BIGINT AS total_reviews,
       100.0 * count_if(sentiment_label = 'positive') / count(*) AS positive_percentage,
       100.0 * count_if(sentiment_label = 'neutral') / count(*) AS neutral_percentage,
       100.0 * count_if(sentiment_label = 'negative') / count(*) AS negative_percentage,
       avg(sentiment_score) AS avg_sentiment_score FROM r
UNION ALL
SELECT 'by_rating', 'rating_' || CASE WHEN rating = floor(rating) THEN CAST(CAST(rating AS BIGINT) AS VARCHAR) ELSE CAST(rating AS VARCHAR) END,
       count(*)::BIGINT, 100.0 * count_if(sentiment_label = 'positive') / count(*), NULL,
       100.0 * count_if(sentiment_label = 'negative') / count(*), avg(sentiment_score)
FROM r WHERE rating IS NOT NULL GROUP BY rating
UNION ALL
SELECT 'by_bank', bank_name, count(*)::BIGINT, 100.0 * count_if(sentiment_label = 'positive') / count(*), NULL,
       100.0 * count_if(sentiment_label = 'negative') / count(*), avg(sentiment_score)
FROM r WHERE bank_name IS NOT NULL GROUP BY bank_name
"""

LABEL_DISTRIBUTION_SQL = """
SELECT sentiment_label, count(*)::BIGINT AS review_count,
       100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM stored_reviews GROUP BY sentiment_label
"""

SCORE_STATS_SQL = """
SELECT count(*)::BIGINT AS n, avg(sentiment_score) AS mean_score, stddev_samp(sentiment_score) AS std_score,
       min(sentiment_score) AS min_score, max(sentiment_score) AS max_score
FROM stored_reviews WHERE sentiment_score IS NOT NULL
"""

BANK_SENTIMENT_RANKING_SQL = """
WITH g AS (
  SELECT b.bank_name, avg(sentiment_score) AS a, count(*) AS n, count_if(sentiment_label = 'positive') AS p
  FROM stored_reviews r JOIN stored_banks b USING (bank_id) GROUP BY b.bank_name
), k AS (
  SELECT *, row_number() OVER (ORDER BY a DESC NULLS LAST, bank_name) AS rk, count(*) OVER () AS nb FROM g
)
SELECT bank_name, round(a, 3) AS avg_score, round(100.0 * p / n, 3) AS positive_percent,
       rk::INTEGER AS rank, rk = 1 AS is_best, rk = nb AS is_worst
FROM k
"""

LABEL_CROSSTAB_SQL = """
WITH r AS (SELECT r.*, b.bank_name FROM stored_reviews r LEFT JOIN stored_banks b USING (bank_id))
SELECT 'bank' AS dimension, bank_name AS value,
       count_if(sentiment_label = 'positive') / count(*) AS positive,
       count_if(sentiment_label = 'negative') / count(*) AS negative,
       count_if(sentiment_label = 'neutral') / count(*) AS neutral
FROM r WHERE bank_name IS NOT NULL GROUP BY bank_name
UNION ALL
SELECT 'rating', printf('%.1f', rating),
       count_if(sentiment_label = 'positive') / count(*),
       count_if(sentiment_label = 'negative') / count(*),
       count_if(sentiment_label = 'neutral') / count(*)
FROM r WHERE rating IS NOT NULL GROUP BY rating
"""

REVIEW_COUNTS_SQL = """
WITH r AS (SELECT r.*, b.bank_name FROM stored_reviews r LEFT JOIN stored_banks b USING (bank_id))
SELECT 'rating' AS grouping, NULL::VARCHAR AS bank_name, rating, NULL::VARCHAR AS sentiment_label, count(*)::BIGINT AS review_count
FROM r GROUP BY rating
UNION ALL
SELECT 'bank', b.bank_name, NULL, NULL, count(r.review_id)::BIGINT
FROM stored_banks b LEFT JOIN stored_reviews r USING (bank_id) GROUP BY b.bank_name
UNION ALL
SELECT 'bank_rating', bank_name, rating, NULL, count(*)::BIGINT FROM r WHERE bank_name IS NOT NULL GROUP BY bank_name, rating
UNION ALL
SELECT 'bank_label', bank_name, NULL, sentiment_label, count(*)::BIGINT FROM r WHERE bank_name IS NOT NULL GROUP BY bank_name, sentiment_label
"""

AVG_RATING_BY_BANK_SQL = """
SELECT b.bank_name, avg(r.rating) AS avg_rating
FROM stored_reviews r JOIN stored_banks b USING (bank_id)
WHERE r.rating IS NOT NULL GROUP BY b.bank_name ORDER BY avg_rating DESC, b.bank_name
"""

MISSING_PROFILE_SQL = """
WITH g AS (
  SELECT bank_name, count(*) AS total,
         count_if(reply_content IS NULL OR reply_content IN ('', 'N/A')) AS m_reply,
         count_if(review_version IS NULL OR review_version IN ('', 'N/A')) AS m_version,
         count_if(rating IS NULL) AS m_rating
  FROM raw_reviews WHERE bank_name IS NOT NULL GROUP BY bank_name
)
SELECT bank_name, column_name, total::BIGINT AS total_reviews, missing::BIGINT AS missing_count, 100.0 * missing / total AS missing_percent
FROM (
  SELECT bank_name, 'reply_content' AS column_name, total, m_reply AS missing FROM g
  UNION ALL SELECT bank_name, 'review_version', total, m_version FROM g
  UNION ALL SELECT bank_name, 'rating', total, m_rating FROM g
)
"""

IMPUTE_RATING_SQL = """
WITH m AS (SELECT bank_name, median(rating) AS med FROM raw_reviews WHERE bank_name IS NOT NULL AND rating IS NOT NULL GROUP BY bank_name)
SELECT r.seq, r.bank_name, coalesce(r.rating, m.med) AS rating, (r.rating IS NULL AND m.med IS NOT NULL) AS imputed
FROM raw_reviews r LEFT JOIN m USING (bank_name)
"""

DEDUP_KEEP_FIRST_SQL = """
SELECT seq, review_id, review_text, rating, review_date, bank_code, bank_name
FROM raw_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq) = 1
"""

ATTACH_SENTIMENT_SQL = """
SELECT r.seq, r.review_id, s.sentiment_label, s.sentiment_score
FROM raw_reviews r LEFT JOIN stored_reviews s ON r.review_id = s.review_id
"""

ATTACH_BANK_NAME_SQL = """
SELECT r.seq, r.bank_code, regexp_replace(a.bank_name, '^\\s+|\\s+$', '', 'g') AS bank_name
FROM raw_reviews r LEFT JOIN bank_apps a ON r.bank_code = a.bank_code
"""

RESOLVE_BANK_ID_SQL = """
SELECT r.seq, r.bank_name, b.bank_id, 'Google Play' AS source
FROM raw_reviews r JOIN stored_banks b ON r.bank_name = b.bank_name
"""

NEW_REVIEWS_SQL = """
SELECT seq, review_id, review_text, CAST(rating AS DOUBLE) AS rating, review_date, bank_name
FROM raw_reviews r WHERE review_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_reviews s WHERE s.review_id = r.review_id)
"""

REVIEWS_OF_LISTED_BANK_SQL = """
SELECT r.* FROM stored_reviews r
WHERE r.bank_id IN (SELECT bank_id FROM stored_banks WHERE bank_name = 'Meridian Trust Bank')
"""

BANK_RATING_REPORT_SQL = """
SELECT b.bank_id, b.bank_name, b.app_name, count(r.review_id)::BIGINT AS review_count,
       CAST(round(CAST(avg(r.rating) AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2)) AS avg_rating
FROM stored_banks b LEFT JOIN stored_reviews r USING (bank_id)
GROUP BY b.bank_id, b.bank_name, b.app_name
ORDER BY avg_rating DESC NULLS FIRST, b.bank_id
"""

BANK_SENTIMENT_REPORT_SQL = """
SELECT b.bank_name, r.sentiment_label, count(*)::BIGINT AS review_count
FROM stored_banks b LEFT JOIN stored_reviews r USING (bank_id)
GROUP BY b.bank_name, r.sentiment_label
ORDER BY b.bank_name, r.sentiment_label NULLS LAST
"""

THRESHOLD_LABEL_SQL = """
SELECT review_id, sentiment_score,
       CASE WHEN sentiment_score > 0.5 THEN 'positive' WHEN sentiment_score < -0.5 THEN 'negative' ELSE 'neutral' END AS label
FROM stored_reviews
"""

LATEST_REVIEWS_SQL = """
SELECT row_number() OVER (ORDER BY review_date DESC NULLS LAST, review_id)::INTEGER AS rank,
       review_id, bank_id, review_text, rating, review_date, sentiment_label, sentiment_score
FROM stored_reviews ORDER BY review_date DESC NULLS LAST, review_id LIMIT 20
"""

SORT_REVIEWS_SQL = """
SELECT row_number() OVER (ORDER BY review_date ASC NULLS LAST, review_id)::BIGINT AS position, review_id, review_date, bank_id
FROM stored_reviews ORDER BY position
"""

THEME_SCORES_SQL = """
SELECT r.review_id, k.theme,
       sum(CASE WHEN len(list_filter(string_split_regex(k.keyword, '\\s+'), lambda x: x <> '')) >= 2 THEN 2 ELSE 1 END)::BIGINT AS score
FROM stored_reviews r JOIN theme_keywords k ON contains(lower(r.review_text), lower(k.keyword))
GROUP BY r.review_id, k.theme
"""

ASSIGNED_THEMES_SQL = """
WITH s AS (
  SELECT r.review_id, k.theme,
         sum(CASE WHEN len(list_filter(string_split_regex(k.keyword, '\\s+'), lambda x: x <> '')) >= 2 THEN 2 ELSE 1 END) AS score
  FROM stored_reviews r JOIN theme_keywords k ON contains(lower(r.review_text), lower(k.keyword))
  GROUP BY r.review_id, k.theme
), o AS (SELECT theme, min(theme_order) AS theme_order FROM theme_keywords GROUP BY theme),
ranked AS (
  SELECT s.review_id, s.theme, row_number() OVER (PARTITION BY s.review_id ORDER BY s.score DESC, o.theme_order, s.theme) AS rn
  FROM s JOIN o USING (theme)
)
SELECT r.review_id,
       coalesce((SELECT list(theme ORDER BY rn) FROM ranked x WHERE x.review_id = r.review_id AND rn <= 3), ['General Feedback']) AS identified_themes
FROM stored_reviews r
"""

STRIPPED_TEXT_SQL = """
SELECT seq, regexp_replace(lower(review_text), '[^\\p{L}\\p{N}_\\s]', '', 'g') AS text FROM raw_reviews
"""

CLEANED_TEXT_SQL = """
SELECT seq, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
         lower(regexp_replace(coalesce(review_text, ''), '^\\s+|\\s+$', '', 'g')),
         '(http|www\\.)\\S+', '', 'g'), '[\\x{1F300}-\\x{1F64F}\\x{1F680}-\\x{1FAFF}]', '', 'g'),
         '[^a-z0-9.,!? ]', ' ', 'g'), ' {2,}', ' ', 'g')) AS clean_text
FROM raw_reviews
"""

STOPWORD_FREE_TOKENS_SQL = """
WITH s AS (SELECT list(word) AS stops FROM stopwords)
SELECT review_id, list_filter(regexp_extract_all(lower(coalesce(review_text, '')), '[\\p{L}\\p{N}_]+'),
       lambda w: regexp_full_match(w, '[a-z]+') AND NOT list_contains(s.stops, w)) AS tokens
FROM stored_reviews, s
"""

NORMALIZED_DATES_SQL = """
SELECT seq, CASE
  WHEN regexp_full_match(review_date, '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(review_date, '%Y-%m-%d') IS NOT NULL
    THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(review_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') AND try_strptime(review_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    THEN CAST(try_strptime(review_date, '%Y-%m-%d %H:%M:%S') AS DATE)
  WHEN regexp_full_match(review_date, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}[+-]\\d{2}:\\d{2}') AND try_strptime(substr(review_date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
    THEN CAST(try_strptime(substr(review_date, 1, 10), '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(review_date, '\\d{2}/\\d{2}/\\d{4}') AND try_strptime(review_date, '%d/%m/%Y') IS NOT NULL
    THEN CAST(try_strptime(review_date, '%d/%m/%Y') AS DATE)
  ELSE DATE '2024-02-01' END AS review_date
FROM raw_reviews
"""

PROCESSED_REVIEWS_SQL = """
WITH m AS (
  SELECT bank_name, median(rating) AS med FROM raw_reviews
  WHERE bank_name IS NOT NULL AND rating IS NOT NULL GROUP BY bank_name
), c AS (
  SELECT r.seq, r.review_id, r.review_text, coalesce(r.rating, m.med) AS rating,
    CASE
      WHEN regexp_full_match(r.review_date, '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(r.review_date, '%Y-%m-%d') IS NOT NULL
        THEN CAST(try_strptime(r.review_date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(r.review_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') AND try_strptime(r.review_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
        THEN CAST(try_strptime(r.review_date, '%Y-%m-%d %H:%M:%S') AS DATE)
      WHEN regexp_full_match(r.review_date, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}[+-]\\d{2}:\\d{2}') AND try_strptime(substr(r.review_date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
        THEN CAST(try_strptime(substr(r.review_date, 1, 10), '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(r.review_date, '\\d{2}/\\d{2}/\\d{4}') AND try_strptime(r.review_date, '%d/%m/%Y') IS NOT NULL
        THEN CAST(try_strptime(r.review_date, '%d/%m/%Y') AS DATE)
      ELSE DATE '2024-02-01' END AS review_date,
    r.bank_code, r.bank_name, r.source, coalesce(r.reply_content, '') AS reply_content,
    coalesce(r.review_version, 'N/A') AS review_version, r.user_name, r.thumbs_up,
    trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
         lower(regexp_replace(coalesce(r.review_text, ''), '^\\s+|\\s+$', '', 'g')),
         '(http|www\\.)\\S+', '', 'g'), '[\\x{1F300}-\\x{1F64F}\\x{1F680}-\\x{1FAFF}]', '', 'g'),
         '[^a-z0-9.,!? ]', ' ', 'g'), ' {2,}', ' ', 'g')) AS clean_text
  FROM raw_reviews r LEFT JOIN m USING (bank_name)
)
SELECT *, length(clean_text)::BIGINT AS text_length FROM c
WHERE length(clean_text) > 5
QUALIFY row_number() OVER (PARTITION BY review_id, clean_text ORDER BY seq) = 1
ORDER BY review_date, seq
"""

# Lexicon scoring over a table ``docs(id, text)``: tokens split on white space and stripped of
# surrounding non-word characters; hits multiplied by a preceding intensifier and by -0.5 after
# a negator; the mean of the clamped hit values (0.0 without hits).
_LEXICON_SCORING = r"""
lex AS (
  SELECT map(list(word) FILTER (WHERE polarity IS NOT NULL), list(polarity) FILTER (WHERE polarity IS NOT NULL)) AS pol,
         map(list(word) FILTER (WHERE intensity IS NOT NULL), list(intensity) FILTER (WHERE intensity IS NOT NULL)) AS inten,
         list(word) FILTER (WHERE negates) AS negs
  FROM polarity_words
), toks AS (
  SELECT d.id,
         list_filter(list_transform(string_split_regex(lower(coalesce(d.text, '')), '\s+'),
                     lambda t: regexp_replace(t, '^[^\p{L}\p{N}'']+|[^\p{L}\p{N}'']+$', '', 'g')), lambda t: length(t) > 0) AS t,
         lex.pol, lex.inten, lex.negs
  FROM docs d, lex
), vals AS (
  SELECT id,
    list_filter(list_transform(t, lambda x, i:
      CASE WHEN pol[x] IS NULL THEN NULL ELSE
        greatest(-1.0, least(1.0,
          pol[x] * coalesce(CASE WHEN i > 1 THEN inten[t[i - 1]] END, 1.0)
          * CASE WHEN (CASE WHEN i > 1 THEN inten[t[i - 1]] END) IS NOT NULL
                 THEN (CASE WHEN i > 2 AND list_contains(negs, t[i - 2]) THEN -0.5 ELSE 1.0 END)
                 ELSE (CASE WHEN i > 1 AND list_contains(negs, t[i - 1]) THEN -0.5 ELSE 1.0 END) END))
      END), lambda v: v IS NOT NULL) AS v
  FROM toks
), scores AS (
  SELECT id, coalesce(list_avg(v), 0.0) AS score, len(v)::BIGINT AS hits FROM vals
)
"""

LEXICON_SCORES_SQL = (
    "WITH docs AS (SELECT review_id AS id, review_text AS text FROM stored_reviews),"
    + _LEXICON_SCORING
    + "SELECT id AS review_id, score AS lexicon_score, hits FROM scores"
)

AGREEMENT_RATE_SQL = (
    "WITH docs AS (SELECT review_id AS id, review_text AS text FROM stored_reviews),"
    + _LEXICON_SCORING
    + """
SELECT count(*)::BIGINT AS total, count_if(r.sentiment_label = l.label)::BIGINT AS agreements,
       count_if(r.sentiment_label = l.label) / count(*) AS agreement_rate,
       100.0 * count_if(r.sentiment_label = l.label) / count(*) AS agreement_percent
FROM stored_reviews r JOIN (
  SELECT id, CASE WHEN score > 0.5 THEN 'positive' WHEN score < -0.5 THEN 'negative' ELSE 'neutral' END AS label FROM scores
) l ON l.id = r.review_id
"""
)

SCORED_REVIEWS_SQL = (
    "WITH processed AS (" + PROCESSED_REVIEWS_SQL.replace("ORDER BY review_date, seq", "") + "), "
    + "docs AS (SELECT seq AS id, clean_text AS text FROM processed),"
    + _LEXICON_SCORING
    + """
SELECT p.seq, p.review_id, p.bank_name, p.rating, p.review_date, p.clean_text, s.score AS sentiment_score,
       CASE WHEN s.score > 0.5 THEN 'positive' WHEN s.score < -0.5 THEN 'negative' ELSE 'neutral' END AS sentiment_label
FROM processed p JOIN scores s ON s.id = p.seq
"""
)

# Stored reviews with their bank name and theme list (as assigned above), one row per review.
_THEMED_STORED = """
scored_themes AS (
  SELECT r.review_id, k.theme,
         sum(CASE WHEN len(list_filter(string_split_regex(k.keyword, '\\s+'), lambda x: x <> '')) >= 2 THEN 2 ELSE 1 END) AS score
  FROM stored_reviews r JOIN theme_keywords k ON contains(lower(r.review_text), lower(k.keyword))
  GROUP BY r.review_id, k.theme
), theme_rank AS (SELECT theme, min(theme_order) AS theme_order FROM theme_keywords GROUP BY theme),
ranked_themes AS (
  SELECT s.review_id, s.theme, row_number() OVER (PARTITION BY s.review_id ORDER BY s.score DESC, o.theme_order, s.theme) AS rn
  FROM scored_themes s JOIN theme_rank o USING (theme)
), themed AS (
  SELECT r.review_id, b.bank_name, r.rating, r.sentiment_label, r.sentiment_score, r.review_date, r.review_text,
         coalesce((SELECT list(theme ORDER BY rn) FROM ranked_themes x WHERE x.review_id = r.review_id AND rn <= 3), ['General Feedback']) AS themes
  FROM stored_reviews r LEFT JOIN stored_banks b USING (bank_id)
), mentions AS (SELECT review_id, bank_name, rating, sentiment_label, sentiment_score, unnest(themes) AS theme FROM themed)
"""

THEME_DISTRIBUTION_SQL = "WITH " + _THEMED_STORED + """
SELECT rank::INTEGER AS rank, theme, mentions, 100.0 * mentions / (SELECT count(*) FROM themed) AS percent_of_reviews,
       100.0 * mentions / (SELECT count(*) FROM mentions) AS percent_of_mentions
FROM (SELECT theme, count(*)::BIGINT AS mentions, row_number() OVER (ORDER BY count(*) DESC, theme) AS rank FROM mentions GROUP BY theme)
WHERE rank <= 10
"""

THEME_OVERVIEW_SQL = "WITH " + _THEMED_STORED + """
SELECT count(*)::BIGINT AS total_reviews, count_if(len(themes) > 0)::BIGINT AS reviews_with_themes,
       100.0 * count_if(len(themes) > 0) / count(*) AS with_themes_percent,
       (SELECT count(DISTINCT theme) FROM mentions)::BIGINT AS unique_themes,
       sum(len(themes)) / count(*) AS themes_per_review,
       sum(len(themes)) / nullif(count_if(len(themes) > 0), 0) AS themes_per_tagged_review
FROM themed
"""

# Per bank: top five themes by mentions (ties by theme) plus the general theme with 0 mentions
# when a bank has fewer than two and does not list it; with totals and distinct themes.
_PADDED_BANK_TOPS = """, per_bank AS (
  SELECT bank_name, count(*)::BIGINT AS total_reviews FROM themed WHERE bank_name IS NOT NULL GROUP BY bank_name
), counts AS (
  SELECT bank_name, theme, count(*)::BIGINT AS mentions,
         row_number() OVER (PARTITION BY bank_name ORDER BY count(*) DESC, theme) AS rank,
         count(*) OVER (PARTITION BY bank_name) AS unique_themes
  FROM mentions WHERE bank_name IS NOT NULL GROUP BY bank_name, theme
), top AS (SELECT * FROM counts WHERE rank <= 5),
pads AS (
  SELECT p.bank_name, coalesce(t.n, 0) + 1 AS rank, 'General Feedback' AS theme, 0::BIGINT AS mentions, coalesce(t.u, 0) AS unique_themes
  FROM per_bank p LEFT JOIN (SELECT bank_name, count(*) AS n, max(unique_themes) AS u, bool_or(theme = 'General Feedback') AS gf FROM top GROUP BY bank_name) t USING (bank_name)
  WHERE coalesce(t.n, 0) < 2 AND NOT coalesce(t.gf, false)
), tops AS (
  SELECT x.bank_name, x.rank::INTEGER AS rank, x.theme, x.mentions, p.total_reviews, x.unique_themes::BIGINT AS unique_themes
  FROM (SELECT bank_name, rank, theme, mentions, unique_themes FROM top UNION ALL SELECT * FROM pads) x JOIN per_bank p USING (bank_name)
)
"""

TOP_THEMES_BY_BANK_SQL = "WITH " + _THEMED_STORED + _PADDED_BANK_TOPS + """
SELECT bank_name, rank, theme, mentions, total_reviews, unique_themes FROM tops
"""

THEME_LABEL_COUNTS_SQL = "WITH " + _THEMED_STORED + """, top AS (
  SELECT theme FROM mentions GROUP BY theme ORDER BY count(*) DESC, theme LIMIT 5
), labels AS (SELECT unnest(['positive', 'negative', 'neutral']) AS sentiment_label)
SELECT t.theme, l.sentiment_label,
       (SELECT count(*) FROM mentions m WHERE m.theme = t.theme AND m.sentiment_label = l.sentiment_label)::BIGINT AS reviews
FROM top t, labels l
"""

TOP_THEMES_BY_POLARITY_SQL = "WITH " + _THEMED_STORED + """
SELECT sentiment_label, rank::INTEGER AS rank, theme, mentions, 100.0 * mentions / all_mentions AS percent
FROM (
  SELECT sentiment_label, theme, count(*)::BIGINT AS mentions,
         row_number() OVER (PARTITION BY sentiment_label ORDER BY count(*) DESC, theme) AS rank,
         sum(count(*)) OVER (PARTITION BY sentiment_label) AS all_mentions
  FROM mentions WHERE sentiment_label IN ('positive', 'negative') GROUP BY sentiment_label, theme
) WHERE rank <= 3
"""

THEME_SENTIMENT_SQL = "WITH " + _THEMED_STORED + """
SELECT theme, mentions, avg_score, row_number() OVER (ORDER BY avg_score DESC NULLS LAST, theme)::INTEGER AS rank
FROM (SELECT theme, count(*)::BIGINT AS mentions, avg(sentiment_score) AS avg_score FROM mentions GROUP BY theme HAVING count(*) >= 5)
"""

DRIVERS_AND_PAIN_POINTS_SQL = """
WITH r AS (
  SELECT b.bank_name,
         CASE WHEN r.rating >= 4 THEN 'driver' WHEN r.rating <= 2 THEN 'pain_point' END AS kind,
         string_split_regex(regexp_replace(lower(r.review_text), '[^\\p{L}\\p{N}_\\s]', '', 'g'), '\\s+') AS words
  FROM stored_reviews r JOIN stored_banks b USING (bank_id)
), w AS (SELECT bank_name, kind, unnest(words) AS word FROM r WHERE kind IS NOT NULL)
SELECT bank_name, kind, rank::INTEGER AS rank, word, n AS count FROM (
  SELECT bank_name, kind, word, count(*)::BIGINT AS n, row_number() OVER (PARTITION BY bank_name, kind ORDER BY count(*) DESC, word) AS rank
  FROM w WHERE length(word) > 3 GROUP BY bank_name, kind, word
) WHERE rank <= 5
"""

_BANK_TOP_THEMES = """, bank_counts AS (
  SELECT bank_name, theme, count(*)::BIGINT AS mentions,
         row_number() OVER (PARTITION BY bank_name ORDER BY count(*) DESC, theme) AS rank
  FROM mentions WHERE bank_name IS NOT NULL GROUP BY bank_name, theme
), bank_top AS (SELECT * FROM bank_counts WHERE rank <= 5)
"""

BANK_THEME_MATRIX_SQL = "WITH " + _THEMED_STORED + _BANK_TOP_THEMES + """
SELECT b.bank_name, a.theme, coalesce(t.mentions, 0)::BIGINT AS mentions
FROM (SELECT DISTINCT bank_name FROM themed WHERE bank_name IS NOT NULL) b
CROSS JOIN (SELECT DISTINCT theme FROM bank_top) a
LEFT JOIN bank_top t ON t.bank_name = b.bank_name AND t.theme = a.theme
"""

THEME_COOCCURRENCE_SQL = "WITH " + _THEMED_STORED + """, multi AS (
  SELECT review_id, themes FROM themed WHERE len(list_distinct(themes)) >= 2
), top AS (
  SELECT theme FROM (SELECT unnest(list_distinct(themes)) AS theme FROM multi) GROUP BY theme ORDER BY count(*) DESC, theme LIMIT 10
)
SELECT a.theme AS theme_a, b.theme AS theme_b,
       CASE WHEN a.theme = b.theme THEN 0
            ELSE (SELECT count(*) FROM multi m WHERE list_contains(m.themes, a.theme) AND list_contains(m.themes, b.theme)) END::BIGINT AS reviews
FROM top a CROSS JOIN top b
"""

THEME_RATING_STATS_SQL = "WITH " + _THEMED_STORED + """, top AS (
  SELECT theme FROM mentions GROUP BY theme ORDER BY count(*) DESC, theme LIMIT 5
)
SELECT m.theme, count(*)::BIGINT AS n, min(m.rating) AS min_rating,
       quantile_cont(m.rating, 0.25) AS q1, quantile_cont(m.rating, 0.5) AS median,
       quantile_cont(m.rating, 0.75) AS q3, max(m.rating) AS max_rating
FROM mentions m JOIN top USING (theme) WHERE m.rating IS NOT NULL GROUP BY m.theme
"""

POSITIVE_VS_NEGATIVE_THEMES_SQL = "WITH " + _THEMED_STORED + """, pos AS (
  SELECT theme, count(*)::BIGINT AS n FROM mentions WHERE sentiment_label = 'positive' GROUP BY theme ORDER BY n DESC, theme LIMIT 5
), neg AS (
  SELECT theme, count(*)::BIGINT AS n FROM mentions WHERE sentiment_label = 'negative' GROUP BY theme ORDER BY n DESC, theme LIMIT 5
)
SELECT coalesce(p.theme, n.theme) AS theme, coalesce(p.n, 0)::BIGINT AS positive_mentions, coalesce(n.n, 0)::BIGINT AS negative_mentions
FROM pos p FULL OUTER JOIN neg n ON p.theme = n.theme
WHERE (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
"""

THEME_EXAMPLES_SQL = "WITH " + _THEMED_STORED + _BANK_TOP_THEMES + """
SELECT bank_name, theme, example_rank::INTEGER AS example_rank, review_id,
       CASE WHEN length(review_text) > 100 THEN substr(review_text, 1, 100) || '...' ELSE review_text END AS example
FROM (
  SELECT m.bank_name, m.theme, t.review_id, t.review_text,
         row_number() OVER (PARTITION BY m.bank_name, m.theme ORDER BY t.review_date NULLS LAST, t.review_id) AS example_rank
  FROM mentions m JOIN themed t USING (review_id) JOIN bank_top b ON b.bank_name = m.bank_name AND b.theme = m.theme
) WHERE example_rank <= 3
"""

THEME_METRICS_SQL = "WITH " + _THEMED_STORED + _PADDED_BANK_TOPS + """
SELECT bank_name, max(total_reviews) AS total_reviews,
       coalesce(max(theme) FILTER (WHERE rank = 1), '') AS top_theme,
       coalesce(max(mentions) FILTER (WHERE rank = 1), 0)::BIGINT AS top_theme_count,
       coalesce(100.0 * max(mentions) FILTER (WHERE rank = 1) / max(total_reviews), 0.0) AS top_theme_percentage,
       coalesce(max(theme) FILTER (WHERE rank = 2), '') AS second_theme,
       coalesce(max(mentions) FILTER (WHERE rank = 2), 0)::BIGINT AS second_theme_count,
       coalesce(100.0 * max(mentions) FILTER (WHERE rank = 2) / max(total_reviews), 0.0) AS second_theme_percentage,
       max(unique_themes)::BIGINT AS unique_themes,
       100.0 * sum(mentions) / max(total_reviews) AS theme_coverage_percentage
FROM tops GROUP BY bank_name
"""

MONTHLY_SENTIMENT_TREND_SQL = """
SELECT b.bank_name, CAST(date_trunc('month', r.review_date) AS DATE) AS month, count(*)::BIGINT AS reviews,
       avg(r.sentiment_score) AS avg_score,
       100.0 * count(*) FILTER (WHERE r.sentiment_label = 'positive') / count(*) AS positive_percent,
       100.0 * count(*) FILTER (WHERE r.sentiment_label = 'negative') / count(*) AS negative_percent
FROM stored_reviews r JOIN stored_banks b USING (bank_id)
WHERE r.review_date IS NOT NULL
GROUP BY b.bank_name, CAST(date_trunc('month', r.review_date) AS DATE)
"""

RATING_LABEL_MISMATCH_SQL = """
SELECT b.bank_name, count(*)::BIGINT AS rated_reviews,
       (count(*) FILTER (WHERE r.rating >= 4 AND r.sentiment_label = 'negative'))::BIGINT AS high_rating_negative,
       (count(*) FILTER (WHERE r.rating <= 2 AND r.sentiment_label = 'positive'))::BIGINT AS low_rating_positive,
       100.0 * (count(*) FILTER (WHERE r.rating >= 4 AND r.sentiment_label = 'negative')
                + count(*) FILTER (WHERE r.rating <= 2 AND r.sentiment_label = 'positive')) / count(*) AS mismatch_percent
FROM stored_reviews r JOIN stored_banks b USING (bank_id)
WHERE r.rating IS NOT NULL
GROUP BY b.bank_name
"""

REPLY_IMPACT_SQL = """
WITH rows AS (
    SELECT * FROM review_payloads WHERE reviewId <> '' AND "at" IS NOT NULL AND score IS NOT NULL
), ordered AS (
    SELECT *,
        row_number() OVER (PARTITION BY reviewId ORDER BY "at", fetched_at NULLS FIRST, score, bank_code NULLS FIRST) AS from_first,
        row_number() OVER (PARTITION BY reviewId ORDER BY "at" DESC, fetched_at DESC NULLS LAST, score) AS from_last,
        min(repliedAt) OVER (PARTITION BY reviewId) AS replied_at
    FROM rows
), reviews AS (
    SELECT f.bank_code, f.replied_at, date_diff('microsecond', f."at", f.replied_at) / 3.6e9 AS hours,
        l.score > f.score AS raised, l."at" AS last_at
    FROM ordered f JOIN ordered l ON f.reviewId = l.reviewId AND f.from_first = 1 AND l.from_last = 1
    WHERE f.score <= 2
)
SELECT bank_code, count(*) AS low_reviews, count(replied_at) AS replied, median(hours) AS median_reply_hours,
    count(*) FILTER (raised AND last_at > replied_at) AS raised_after_reply,
    count(*) FILTER (raised AND replied_at IS NULL) AS raised_without_reply
FROM reviews GROUP BY bank_code
"""

REFERENCE_SQL = {
    "sentiment_overall": SENTIMENT_OVERALL_SQL,
    "sentiment_by_rating": SENTIMENT_BY_RATING_SQL,
    "sentiment_by_bank_rating": SENTIMENT_BY_BANK_RATING_SQL,
    "sentiment_summary": SENTIMENT_SUMMARY_SQL,
    "label_distribution": LABEL_DISTRIBUTION_SQL,
    "score_stats": SCORE_STATS_SQL,
    "bank_sentiment_ranking": BANK_SENTIMENT_RANKING_SQL,
    "label_crosstab": LABEL_CROSSTAB_SQL,
    "review_counts": REVIEW_COUNTS_SQL,
    "avg_rating_by_bank": AVG_RATING_BY_BANK_SQL,
    "missing_profile": MISSING_PROFILE_SQL,
    "impute_rating": IMPUTE_RATING_SQL,
    "dedup_keep_first": DEDUP_KEEP_FIRST_SQL,
    "attach_sentiment": ATTACH_SENTIMENT_SQL,
    "attach_bank_name": ATTACH_BANK_NAME_SQL,
    "resolve_bank_id": RESOLVE_BANK_ID_SQL,
    "new_reviews": NEW_REVIEWS_SQL,
    "reviews_for_bank": REVIEWS_OF_LISTED_BANK_SQL,
    "bank_rating_report": BANK_RATING_REPORT_SQL,
    "bank_sentiment_report": BANK_SENTIMENT_REPORT_SQL,
    "threshold_label": THRESHOLD_LABEL_SQL,
    "latest_reviews": LATEST_REVIEWS_SQL,
    "sort_reviews": SORT_REVIEWS_SQL,
    "theme_scores": THEME_SCORES_SQL,
    "assign_themes": ASSIGNED_THEMES_SQL,
    "strip_punctuation": STRIPPED_TEXT_SQL,
    "clean_text": CLEANED_TEXT_SQL,
    "tokenize": STOPWORD_FREE_TOKENS_SQL,
    "normalize_dates": NORMALIZED_DATES_SQL,
    "preprocess_reviews": PROCESSED_REVIEWS_SQL,
    "lexicon_sentiment": LEXICON_SCORES_SQL,
    "agreement_rate": AGREEMENT_RATE_SQL,
    "sentiment_analysis_run": SCORED_REVIEWS_SQL,
    "theme_distribution": THEME_DISTRIBUTION_SQL,
    "theme_overview": THEME_OVERVIEW_SQL,
    "top_themes_by_bank": TOP_THEMES_BY_BANK_SQL,
    "theme_label_counts": THEME_LABEL_COUNTS_SQL,
    "top_themes_by_polarity": TOP_THEMES_BY_POLARITY_SQL,
    "theme_sentiment": THEME_SENTIMENT_SQL,
    "drivers_and_pain_points": DRIVERS_AND_PAIN_POINTS_SQL,
    "bank_theme_matrix": BANK_THEME_MATRIX_SQL,
    "theme_cooccurrence": THEME_COOCCURRENCE_SQL,
    "theme_rating_stats": THEME_RATING_STATS_SQL,
    "positive_vs_negative_themes": POSITIVE_VS_NEGATIVE_THEMES_SQL,
    "theme_examples": THEME_EXAMPLES_SQL,
    "theme_metrics": THEME_METRICS_SQL,
    "reply_impact": REPLY_IMPACT_SQL,
    "monthly_sentiment_trend": MONTHLY_SENTIMENT_TREND_SQL,
    "rating_label_mismatch": RATING_LABEL_MISMATCH_SQL,
}
