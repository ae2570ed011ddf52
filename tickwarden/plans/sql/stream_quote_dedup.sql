SELECT DISTINCT symbol, timestamp, price, percent_change FROM quotes
