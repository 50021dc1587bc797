WITH sampled_texts AS ${quote_texts}
SELECT * EXCLUDE (source) FROM ${sample_verdicts}
