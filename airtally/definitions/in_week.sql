day BETWEEN DATE '2026-06-01' AND DATE '2026-06-07'
