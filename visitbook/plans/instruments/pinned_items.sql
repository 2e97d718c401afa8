-- The battery items with their clean pin.
SELECT *, regexp_replace(upper(@tidy(pin)), '[ \t\r\n]*_[ \t\r\n]*', '_') AS clean_pin FROM battery_items
