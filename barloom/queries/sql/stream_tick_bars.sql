SELECT * FROM ticks_to_bars
