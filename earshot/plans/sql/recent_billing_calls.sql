-- uses: scored_calls
SELECT * FROM scored_calls
WHERE call_category = 'Billing or Refund' AND call_date >= (SELECT max(call_date) - 29 FROM calls)
