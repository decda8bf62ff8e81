SELECT arrival_id, word_no, msg_key, ts_ms, word FROM text_words
