-- The source tables. A column is its name, ! if required, and :type unless it is text.
source_tables(source_table, system, hub_name, serial_id, key_columns, other_columns) AS (VALUES
    ('users', 'user_service', 'hub_user', 'user_id', ['user_external_id'],
        'email! first_name! last_name! phone date_of_birth:date registration_date!:ts status!
        VALID AUDIT'),
    ('user_addresses', 'user_service', 'hub_address', 'address_id', ['address_external_id'],
        'user_external_id! address_type! PLACE apartment is_default!:flag VALID AUDIT'),
    ('user_status_history', 'user_service', NULL, 'history_id', ['user_external_id'],
        'STATUS session_id ip_address user_agent'),
    ('orders', 'order_service', 'hub_order', 'order_id', ['order_external_id'],
        'user_external_id! order_number! order_date!:ts status! subtotal!:15.2 tax_amount!:15.2
        shipping_cost!:15.2 discount_amount!:15.2 total_amount!:15.2 currency!
        delivery_address_external_id! delivery_type! expected_delivery_date:date
        actual_delivery_date:date payment_method! payment_status! VALID AUDIT'),
    ('products', 'order_service', 'hub_product', 'product_id', ['product_sku'],
        'product_name! category! brand! price!:15.2 currency! weight_grams:int
        dimensions_length_cm:8.2 dimensions_width_cm:8.2 dimensions_height_cm:8.2 is_active!:flag
        VALID AUDIT'),
    ('order_items', 'order_service', NULL, 'order_item_id', ['order_external_id', 'product_sku'],
        'quantity!:int unit_price!:15.2 total_price!:15.2 product_name_snapshot!
        product_category_snapshot! product_brand_snapshot! AUDIT'),
    ('order_status_history', 'order_service', NULL, 'history_id', ['order_external_id'],
        'STATUS session_id ip_address notes'),
    ('shipments', 'logistics_service', 'hub_shipment', 'shipment_id', ['shipment_external_id'],
        'order_external_id! tracking_number! status! weight_grams:int volume_cubic_cm:int
        package_count!:int origin_warehouse_code! destination_type! destination_pickup_point_code
        destination_address_external_id created_date!:ts dispatched_date:ts
        estimated_delivery_date:ts actual_delivery_date:ts delivery_notes recipient_name!
        delivery_signature VALID AUDIT'),
    ('warehouses', 'logistics_service', 'hub_warehouse', 'warehouse_id', ['warehouse_code'],
        'warehouse_name! warehouse_type! PLACE is_active!:flag max_capacity_cubic_meters:10.2
        operating_hours contact_phone manager_name VALID AUDIT'),
    ('pickup_points', 'logistics_service', 'hub_pickup_point', 'pickup_point_id',
        ['pickup_point_code'],
        'pickup_point_name! pickup_point_type! PLACE is_active!:flag max_capacity_packages:int
        operating_hours contact_phone partner_name VALID AUDIT'),
    ('shipment_movements', 'logistics_service', NULL, 'movement_id', ['shipment_external_id'],
        'movement_type! location_type! location_code! movement_datetime!:ts operator_name notes
        latitude:10.8 longitude:11.8 created_at!:ts created_by!'),
    ('shipment_status_history', 'logistics_service', NULL, 'history_id', ['shipment_external_id'],
        'STATUS location_type location_code notes customer_notified!:flag')
),
column_words AS (
    SELECT source_table, len(key_columns) AS key_size,
        list_transform(key_columns, lambda c: c || '!')
        || regexp_split_to_array(other_columns
            .replace('VALID', 'effective_from!:ts effective_to:ts is_current!:flag')
            .replace('AUDIT', 'created_at!:ts updated_at!:ts created_by! updated_by!')
            .replace('PLACE', 'country! region city! street_address! postal_code')
            .replace('STATUS', 'old_status new_status! change_reason changed_at!:ts changed_by!'),
            '\s+') AS words
    FROM source_tables
),
source_columns AS (
    SELECT source_table, place, place <= key_size AS is_key, contains(word, '!') AS is_required,
        regexp_extract(word, '^\w+') AS column_name, split_part(word, ':', 2) AS type,
        try_cast(split_part(type, '.', 2) AS INT) AS scale,
        try_cast(split_part(type, '.', 1) AS INT) - scale AS whole_digits
    FROM (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM column_words)
)
