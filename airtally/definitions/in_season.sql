day BETWEEN DATE '2026-04-20' AND DATE '2026-06-14'
