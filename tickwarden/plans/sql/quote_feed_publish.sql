SELECT body AS value FROM gated_polls WHERE json_valid(body)
