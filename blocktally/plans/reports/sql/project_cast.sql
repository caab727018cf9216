SELECT 'blocks' AS metric, report_end AS measured_at, builder_pubkey AS builder,
    blocks::INT AS value
FROM day_counts
