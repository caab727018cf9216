SELECT inserted_at::DATE AS insert_date,
    list_sort(list(epoch_us(arrived_at) - epoch_us(inserted_at))) AS lags
FROM delivered
WHERE inserted_at IS NOT NULL
GROUP BY insert_date
