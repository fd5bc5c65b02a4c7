WITH active AS (
  SELECT DISTINCT email, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month FROM shop_orders
  WHERE created_at IS NOT NULL AND status IN ('paid', 'processing', 'shipped', 'delivered')),
cohorts AS (SELECT email, min(month) AS cohort FROM active GROUP BY 1)
SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_later,
       (SELECT count(*) FROM cohorts s WHERE s.cohort = c.cohort) AS cohort_size, count(*) AS customers
FROM active a JOIN cohorts c USING (email) GROUP BY 1, 2
