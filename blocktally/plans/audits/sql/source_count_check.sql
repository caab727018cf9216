SELECT unnest(['get_count', 'get_one']) AS task, count(*) AS row_count FROM block_profits
