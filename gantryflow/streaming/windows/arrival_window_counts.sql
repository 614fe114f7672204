-- Valid messages per card and five-minute window of arrival, by the minute in which the window ends.
-- uses: dated_messages
SELECT arrived_s // 60 + i AS minute_no, card, count(*) AS flux FROM dated_messages, range(1, 6) AS steps(i) GROUP BY ALL
