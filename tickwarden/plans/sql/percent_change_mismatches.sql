SELECT partition_id, offset_no, position, symbol, percent_change AS reported,
       100 * (price / previous_close - 1) AS implied
FROM quotes WHERE isfinite(previous_close) AND previous_close > 0 AND abs(reported - implied) > 0.01
