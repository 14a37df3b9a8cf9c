sign(sum(${billionths}))
* ((2 * abs(sum(${billionths})) + count(amount) * 10000000) // (2 * count(amount) * 10000000)) / 100
