WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
), levels AS (
    SELECT *, (1.5::DOUBLE * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER capped, 0))
        / (sum(weight) OVER () - coalesce(sum(weight) OVER capped, 0)) AS level
    FROM sources
    WINDOW capped AS (ORDER BY source_size / weight ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), rates AS (
    SELECT *, least(2 * source_size, weight * max(level) OVER ()) AS target,
        coalesce(target / nullif(source_size, 0), 0) AS rate
    FROM levels
), drawn AS (
    SELECT sizes.*, source_size, target, floor(rate)::INT + (
        ('0x' || md5(concat_ws(':', '0', doc_id))[:13])::BIGINT / pow(16, 13) < rate - floor(rate)
    )::INT AS copies
    FROM sizes JOIN rates ON sizes.source IS NOT DISTINCT FROM rates.source
)
SELECT doc_id, size, source_size, target, size * copies AS taken, source, copies FROM drawn
