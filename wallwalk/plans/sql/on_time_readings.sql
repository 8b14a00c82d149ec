SELECT * FROM readings WHERE epoch_us(received_at) - epoch_us(ts) <= 60000000
