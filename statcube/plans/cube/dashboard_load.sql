-- The way through workbooks changes nothing.
-- uses: period_domain
SELECT * FROM period_domain
