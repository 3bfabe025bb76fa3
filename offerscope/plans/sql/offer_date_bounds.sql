SELECT min(CAST(send_ts AS DATE)) AS first_send_date, max(CAST(send_ts AS DATE)) AS last_send_date FROM offer_history
