SELECT * EXCLUDE (source) FROM verdicts WHERE source = 'archive'
