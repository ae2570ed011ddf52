SELECT date, value, country, string_split(indicator_id, '.')[2] AS indicator
FROM observations SEMI JOIN countries USING (country) SEMI JOIN indicator_catalog USING (indicator_id)
