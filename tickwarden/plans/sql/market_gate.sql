SELECT market, poll_id, symbol, polled_at, status_code FROM gated_polls
