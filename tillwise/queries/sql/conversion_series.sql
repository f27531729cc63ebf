SELECT date, restaurant_conversion, restaurant_value FROM {gold_restaurant_conversion}
