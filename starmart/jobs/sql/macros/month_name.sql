['Janeiro', 'Fevereiro', 'Marco', 'Abril', 'Maio', 'Junho',
 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][$1]
