SELECT db, tb, dt, pk, row_text FROM live_row
