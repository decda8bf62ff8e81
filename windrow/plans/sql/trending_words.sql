SELECT this.hour_start, this.word, this.occurrences,
       coalesce(previous.occurrences, 0) AS previous_occurrences,
       this.occurrences / (previous_occurrences + 1) AS growth
FROM hourly_words AS this
LEFT JOIN hourly_words AS previous
    ON previous.word = this.word AND previous.hour_start = this.hour_start - 3600000
WHERE this.occurrences >= 5 AND growth >= 3
