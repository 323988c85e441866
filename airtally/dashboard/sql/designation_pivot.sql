${grid(designation)}
