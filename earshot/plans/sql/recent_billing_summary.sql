-- uses: recent_billing_calls AS grouped_calls, typical_sentences
SELECT
    (SELECT max(call_date) - 29 FROM calls) AS window_start,
    (SELECT max(call_date) FROM calls) AS window_end,
    count(call_id) AS total_calls,
    (round(100 * sum(score) / count(score)) / 100)::DECIMAL(4, 2) AS avg_sentiment,
    count(*) FILTER (score = -1) AS negative_call_count,
    count(*) FILTER (score = 1) AS positive_call_count,
    count(*) FILTER (overall_sentiment = 'neutral') AS neutral_call_count,
    count(*) FILTER (overall_sentiment = 'mixed') AS mixed_call_count,
    (SELECT string_agg(sentence, chr(10) ORDER BY rank) FROM typical_sentences) AS digest
FROM grouped_calls
