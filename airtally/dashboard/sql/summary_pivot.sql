${grid(show_name)}
