-- p50, p95 and p99 of the ascending list "latencies".
{
    'p50': coalesce(latencies[len(latencies) * 50 // 100 + 1], 0),
    'p95': coalesce(latencies[len(latencies) * 95 // 100 + 1], 0),
    'p99': coalesce(latencies[len(latencies) * 99 // 100 + 1], 0)
}
